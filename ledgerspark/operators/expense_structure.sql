-- uses: alloc, real
WITH e AS (
  SELECT coalesce(sum(CASE WHEN pnl_group IN ('Operating Costs', 'Operating Expenses', 'Revenue Deductions') THEN amount END), 0) AS op,
         coalesce(sum(CASE WHEN pnl_group IS NULL OR pnl_group NOT IN ('Operating Costs', 'Operating Expenses', 'Revenue Deductions') THEN amount END), 0) AS nop
  FROM alloc_g WHERE kind = 'DESPESA' AND due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), r AS (
  SELECT coalesce(sum(net), 0) AS rr FROM real
  WHERE origin_kind = 'RECEITA' AND flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
)
SELECT op AS operating, nop AS non_operating, rr AS realized_revenue,
       CASE WHEN rr <> 0 THEN op / CAST(rr AS DOUBLE) * 100 END AS operating_pct,
       CASE WHEN rr <> 0 THEN nop / CAST(rr AS DOUBLE) * 100 END AS non_operating_pct
FROM e, r
