-- uses: alloc
SELECT kind, id, position, category_id, pnl_group, pnl_entry, amount FROM alloc_g
