-- uses: bridge
WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), r AS (
  SELECT date_trunc('month', flow_date)::DATE AS month,
         coalesce(sum(CASE WHEN origin_kind = 'RECEITA' THEN net END), 0) AS ri,
         coalesce(sum(CASE WHEN origin_kind = 'DESPESA' THEN net END), 0) AS ro
  FROM real WHERE year(flow_date) = 2025 GROUP BY 1
), p AS (
  SELECT date_trunc('month', due_date)::DATE AS month,
         coalesce(sum(CASE WHEN kind = 'RECEITA' THEN unpaid END), 0) AS pi,
         coalesce(sum(CASE WHEN kind = 'DESPESA' THEN unpaid END), 0) AS po
  FROM inst WHERE status = 'PENDING' AND year(due_date) = 2025 AND due_date > (SELECT l FROM bridge) GROUP BY 1
), j AS (
  SELECT month, coalesce(ri, 0) AS ri, coalesce(ro, 0) AS ro, coalesce(pi, 0) AS pi, coalesce(po, 0) AS po
  FROM months LEFT JOIN r USING (month) LEFT JOIN p USING (month)
)
SELECT month, ri + pi AS inflow, ro + po AS outflow,
       (SELECT b FROM bridge) + sum(ri - ro) OVER (ORDER BY month) - sum(ri - ro) OVER ()
         + sum(pi - po) OVER (ORDER BY month) AS balance
FROM j
