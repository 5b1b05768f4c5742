-- uses: real
WITH days AS (
  SELECT CAST(d AS DATE) AS made_on
  FROM range((SELECT date_trunc('month', min(flow_date)) FROM real), TIMESTAMP '2025-06-15', INTERVAL 1 MONTH) t(d)
),
spine AS (
  SELECT made_on, CAST(made_on + to_months(CAST(h AS INTEGER)) AS DATE) AS month, CAST(h AS INTEGER) AS horizon
  FROM days, range(4) t(h) WHERE last_day(made_on + to_months(CAST(h AS INTEGER))) < DATE '2025-06-15'
),
open_items AS (
  SELECT s.made_on, s.month, i.kind,
         greatest(i.total - coalesce((SELECT sum(p.gross) FROM stl p WHERE p.installment_id = i.id AND p.paid_date < s.made_on), 0), 0) AS open
  FROM spine s JOIN inst i ON date_trunc('month', i.due_date) = s.month AND i.created_at < s.made_on
),
expected AS (
  SELECT made_on, month, sum(open) FILTER (kind = 'RECEITA') AS ein, sum(open) FILTER (kind = 'DESPESA') AS eout
  FROM open_items GROUP BY made_on, month
),
actual AS (
  SELECT date_trunc('month', flow_date) AS month, sum(net) FILTER (origin_kind = 'RECEITA') AS ain, sum(net) FILTER (origin_kind = 'DESPESA') AS aout
  FROM real GROUP BY 1
)
SELECT s.made_on, s.month, s.horizon, coalesce(ein, 0) AS expected_in, coalesce(eout, 0) AS expected_out,
       coalesce(ain, 0) AS actual_in, coalesce(aout, 0) AS actual_out,
       coalesce(ain, 0) - coalesce(aout, 0) - coalesce(ein, 0) + coalesce(eout, 0) AS error
FROM spine s LEFT JOIN expected e ON e.made_on = s.made_on AND e.month = s.month LEFT JOIN actual a ON a.month = s.month
