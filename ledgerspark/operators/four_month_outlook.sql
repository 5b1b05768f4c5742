-- uses: real
WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-06-01', DATE '2025-10-01', INTERVAL 1 MONTH) t(d)
), v AS (
  SELECT DATE '2025-06-01' AS month, realized_net AS x FROM real
  WHERE flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-14'
  UNION ALL
  SELECT date_trunc('month', due_date)::DATE, CASE WHEN kind = 'RECEITA' THEN unpaid ELSE -unpaid END
  FROM inst WHERE status = 'PENDING' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-09-30'
)
SELECT month, coalesce((SELECT sum(x) FROM v WHERE v.month = months.month), 0) AS net FROM months
