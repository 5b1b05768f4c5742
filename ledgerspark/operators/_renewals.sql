-- uses: terms, scen, inst
elig AS (
  SELECT t.id, t.customer_id, t.renewal_start, t.renewal_end, t.renewal_base FROM terms t
  WHERE t.eligible AND t.renewal_start IS NOT NULL AND t.renewal_base IS NOT NULL
    AND coalesce((SELECT renewal_active FROM scen WHERE item = 'RENEWAL'), true)
    AND t.id NOT IN (SELECT id FROM scen WHERE item = 'EXCLUDED')
),
cmu AS (
  SELECT party_id AS c, date_trunc('month', due_date)::DATE AS m, sum(unpaid) AS u FROM inst
  WHERE kind = 'RECEITA' AND party_id IS NOT NULL AND due_date IS NOT NULL GROUP BY 1, 2
),
gap_m AS (
  SELECT e.*, CAST(mm AS DATE) AS month FROM elig e,
    LATERAL (SELECT unnest(range(e.renewal_start - INTERVAL 1 MONTH, e.renewal_end + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS mm)
),
gap_u AS (
  SELECT g.*, coalesce(c.u, 0) AS u FROM gap_m g LEFT JOIN cmu c ON c.c = g.customer_id AND c.m = g.month
),
gap_l AS (
  SELECT *, lag(u) OVER (PARTITION BY id ORDER BY month) AS prev FROM gap_u
),
gap AS (
  SELECT id, customer_id,
         CASE WHEN max(CASE WHEN month < renewal_start THEN u END) = 0 THEN renewal_start
              ELSE min(CASE WHEN month >= renewal_start AND u < prev - renewal_base / 2 THEN month END) END AS renew_from,
         renewal_end, renewal_base
  FROM gap_l GROUP BY id, customer_id, renewal_start, renewal_end, renewal_base
),
renew AS (SELECT * FROM gap WHERE renew_from IS NOT NULL)
