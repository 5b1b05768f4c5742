flat_src AS (
  SELECT row_number() OVER () AS r, description, subitems FROM pnl_tree
),
flat_subs AS (
  SELECT r, description AS g, unnest(subitems) AS sub, generate_subscripts(subitems, 1) AS sp FROM flat_src
),
flat_cats AS (
  SELECT r, sp, g, sub.description AS s, unnest(sub.categories) AS c,
         generate_subscripts(sub.categories, 1) AS cp
  FROM flat_subs
),
flat AS (
  SELECT c.id AS category_id, arg_min(g, (r, sp, cp)) AS pnl_group, arg_min(s, (r, sp, cp)) AS pnl_subgroup
  FROM flat_cats WHERE c.id IS NOT NULL GROUP BY c.id
)
