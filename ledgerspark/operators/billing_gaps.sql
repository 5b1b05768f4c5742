-- uses: terms
WITH billed AS (
  SELECT contract_id, CAST(date_trunc('month', PARSE_DATE(sale_date)) AS DATE) AS m, sum(coalesce(total, 0)) AS t
  FROM contract_sales WHERE contract_id IS NOT NULL AND PARSE_DATE(sale_date) IS NOT NULL GROUP BY 1, 2
),
running AS (
  SELECT t.id, t.customer_id, (SELECT min(m) FROM billed b WHERE b.contract_id = t.id) AS first_month
  FROM terms t WHERE t.recurring AND t.status = 'ATIVO'
),
unbilled AS (
  SELECT r.id, r.customer_id, CAST(d AS DATE) AS m,
         CAST(d AS DATE) - to_months(CAST(row_number() OVER (PARTITION BY r.id ORDER BY d) AS INTEGER)) AS island
  FROM running r, range(TIMESTAMP '2000-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) t(d)
  WHERE d > r.first_month AND NOT EXISTS (SELECT 1 FROM billed b WHERE b.contract_id = r.id AND b.m = CAST(d AS DATE))
),
gaps AS (
  SELECT id, customer_id, min(m) AS from_month, max(m) AS to_month, CAST(count(*) AS INTEGER) AS gap_months
  FROM unbilled GROUP BY id, customer_id, island
)
SELECT g.id AS contract_id, g.customer_id, g.from_month, g.to_month, g.gap_months, b.t AS monthly_amount,
       b.t * g.gap_months AS missed, EXISTS (SELECT 1 FROM billed l WHERE l.contract_id = g.id AND l.m > g.to_month) AS resumed
FROM gaps g JOIN billed b ON b.contract_id = g.id AND b.m = CAST(g.from_month - INTERVAL 1 MONTH AS DATE)
