-- uses: flat
catdim_j AS (
  SELECT c.id, c.name, c.kind, f.pnl_group, f.pnl_subgroup, c.pnl_entry
  FROM categories c LEFT JOIN flat f ON c.id = f.category_id
),
catdim AS (
  SELECT id, name, kind, pnl_group, pnl_subgroup,
         coalesce(pnl_entry, (SELECT min(x.pnl_entry) FROM catdim_j x
                              WHERE x.pnl_subgroup = catdim_j.pnl_subgroup AND x.pnl_entry IS NOT NULL)) AS pnl_entry
  FROM catdim_j
)
