-- uses: inst
WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), a AS (
  SELECT date_trunc('month', due_date)::DATE AS month,
         sum(CASE WHEN kind = 'RECEITA' THEN total END) AS i, sum(CASE WHEN kind = 'DESPESA' THEN total END) AS o
  FROM inst WHERE year(due_date) = 2025 GROUP BY 1
)
SELECT month, coalesce(i, 0) AS inflow, coalesce(o, 0) AS outflow, coalesce(i, 0) - coalesce(o, 0) AS net,
       sum(coalesce(i, 0) - coalesce(o, 0)) OVER (ORDER BY month) AS running_net
FROM months LEFT JOIN a USING (month)
