WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), s AS (
  SELECT date_trunc('month', PARSE_DATE(sale_date))::DATE AS month, sum(coalesce(total, 0)) AS m
  FROM contract_sales WHERE year(PARSE_DATE(sale_date)) = 2025 GROUP BY 1
)
SELECT month, coalesce(m, 0) AS mrr FROM months LEFT JOIN s USING (month)
