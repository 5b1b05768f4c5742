stl_one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM settlements) WHERE rn = 1
),
stl AS (
  SELECT id, installment_id, upper(trim(event_type)) AS event_type,
         coalesce(PARSE_DATE(paid_date), PARSE_DATE(settlement_date)) AS paid_date,
         coalesce(composition.gross, value, 0) AS gross, coalesce(composition.net, 0) AS net,
         CASE WHEN upper(trim(event_type)) = 'DESPESA' THEN -coalesce(composition.gross, value, 0)
              ELSE coalesce(composition.gross, value, 0) END AS signed_gross,
         created_at, updated_at
  FROM stl_one
)
