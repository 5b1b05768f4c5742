-- uses: real
WITH k(kind) AS (VALUES ('RECEITA'), ('DESPESA'))
SELECT k.kind,
  (SELECT coalesce(sum(unpaid), 0) FROM inst i WHERE i.kind = k.kind AND (i.status IS NULL OR i.status <> 'ACQUITTED')
     AND i.due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30') AS open_to_month_end,
  (SELECT coalesce(sum(net), 0) FROM real r WHERE r.origin_kind = k.kind
     AND r.flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30') AS realized,
  (SELECT coalesce(sum(unpaid), 0) FROM inst i WHERE i.kind = k.kind AND (i.status IS NULL OR i.status <> 'ACQUITTED')
     AND i.due_date < DATE '2025-06-15') AS overdue
FROM k
