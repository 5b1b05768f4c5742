-- uses: stl
WITH c AS (
  SELECT DISTINCT id FROM (
    SELECT id, status, paid FROM receivables UNION ALL SELECT id, status, paid FROM payables
  ) WHERE id IS NOT NULL AND (upper(trim(status)) IN ('ACQUITTED', 'PAGO', 'RECEBIDO', 'QUITADO') OR paid > 0)
), per AS (SELECT installment_id, count(*) AS n, sum(gross) AS g FROM stl GROUP BY 1)
SELECT c.id, CASE WHEN coalesce(n, 0) > 0 THEN 'FOUND' ELSE 'EMPTY' END AS outcome, coalesce(n, 0) AS settlements,
       coalesce(g, 0) AS gross_total
FROM c LEFT JOIN per ON c.id = per.installment_id
UNION ALL
SELECT NULL, 'ORPHAN', coalesce(sum(n), 0), coalesce(sum(g), 0) FROM per WHERE installment_id NOT IN (SELECT id FROM c)
