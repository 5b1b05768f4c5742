-- uses: inst
SELECT kind, id,
       list_filter(categories, lambda x: x.id IS NOT NULL)[1].id AS category_id,
       list_filter(categories, lambda x: x.name IS NOT NULL)[1].name AS category_name,
       coalesce(len(categories), 0) AS category_count,
       list_filter(cost_centers, lambda x: x.id IS NOT NULL)[1].id AS cost_center_id,
       list_filter(cost_centers, lambda x: x.name IS NOT NULL)[1].name AS cost_center_name,
       coalesce(len(cost_centers), 0) AS cost_center_count
FROM inst
