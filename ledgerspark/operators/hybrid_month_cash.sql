-- uses: real
WITH r AS (
  SELECT coalesce(sum(CASE WHEN origin_kind = 'RECEITA' THEN net END), 0) AS ri,
         coalesce(sum(CASE WHEN origin_kind = 'DESPESA' THEN net END), 0) AS ro
  FROM real WHERE flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-14'
), p AS (
  SELECT coalesce(sum(CASE WHEN kind = 'RECEITA' THEN unpaid END), 0) AS pi,
         coalesce(sum(CASE WHEN kind = 'DESPESA' THEN unpaid END), 0) AS po
  FROM inst WHERE status = 'PENDING' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30'
)
SELECT ri + pi AS inflow, ro + po AS outflow, (ri + pi) - (ro + po) AS net FROM r, p
