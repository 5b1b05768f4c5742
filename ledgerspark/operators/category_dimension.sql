-- uses: catdim
SELECT id, name, kind, pnl_group, pnl_subgroup, pnl_entry FROM catdim
