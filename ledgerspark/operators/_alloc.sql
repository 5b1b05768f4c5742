-- uses: inst, catdim
alloc_e AS (
  SELECT kind, id, total, due_date, accrual_date, list_filter(categories, lambda x: x.id IS NOT NULL) AS kept
  FROM inst
),
alloc AS (
  SELECT a.kind, a.id, a.due_date, a.accrual_date, CAST(u.pos - 1 AS INTEGER) AS position, u.cid AS category_id,
         CAST(a.total AS DOUBLE) / len(a.kept) AS amount
  FROM alloc_e a, LATERAL (SELECT unnest(a.kept).id AS cid, generate_subscripts(a.kept, 1) AS pos) u
  WHERE len(a.kept) > 0
  UNION ALL
  SELECT kind, id, due_date, accrual_date, 0, NULL, CAST(total AS DOUBLE) FROM alloc_e
  WHERE kept IS NULL OR len(kept) = 0
),
alloc_g AS (
  SELECT a.*, d.pnl_group, d.pnl_entry FROM alloc a LEFT JOIN catdim d ON a.category_id = d.id
)
