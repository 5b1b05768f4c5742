-- uses: flat
SELECT category_id, pnl_group, pnl_subgroup FROM flat
