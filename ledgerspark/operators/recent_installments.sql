-- uses: inst
SELECT kind, id, status, due_date, paid_date, total, paid, unpaid FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN kind = 'RECEITA' THEN 0 ELSE 1 END) AS k
  FROM inst WHERE id IS NOT NULL AND (paid_date IS NOT NULL OR due_date >= DATE '2025-06-15' - INTERVAL 90 DAY)
) WHERE k = 1
