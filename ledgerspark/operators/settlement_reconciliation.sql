-- uses: inst, stl
WITH s AS (
  SELECT installment_id, count(*) AS n, sum(gross) AS g, max(paid_date) AS last_paid FROM stl GROUP BY 1
)
SELECT kind, id, paid, coalesce(n, 0) AS settlements, coalesce(g, 0) AS settled, paid - coalesce(g, 0) AS difference,
       last_paid AS last_paid_date,
       CASE WHEN n IS NULL THEN 'MISSING' WHEN g = paid THEN 'MATCHED' WHEN g < paid THEN 'UNDER' ELSE 'OVER' END AS result
FROM inst LEFT JOIN s ON s.installment_id = inst.id
WHERE paid <> 0 OR n IS NOT NULL
