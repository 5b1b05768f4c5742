scen_valid AS (
  SELECT *, (trim(projection.name) <> '' AND PARSE_DATE(projection.start_month) IS NOT NULL
             AND PARSE_DATE(projection.end_month) IS NOT NULL
             AND PARSE_DATE(projection.start_month) <= PARSE_DATE(projection.end_month)) AS ok
  FROM scenario_changes
),
scen_proj AS (
  SELECT projection.id AS id, arg_max(action, change_id) AS a, arg_max(projection, change_id) AS p
  FROM scen_valid WHERE ((action = 'upsert' AND coalesce(ok, false)) OR action = 'delete') AND projection.id IS NOT NULL
  GROUP BY projection.id
),
scen AS (
  SELECT 'PROJECTION' AS item, id, p.name AS name, p.type AS type, PARSE_DATE(p.start_month) AS start_month,
         PARSE_DATE(p.end_month) AS end_month, p.monthly_value AS monthly_value, CAST(NULL AS BOOLEAN) AS renewal_active
  FROM scen_proj WHERE a = 'upsert'
  UNION ALL
  SELECT 'EXCLUDED', contract_id, NULL, NULL, NULL, NULL, NULL, NULL FROM scenario_changes
  WHERE action IN ('exclude_contract', 'include_contract') AND contract_id IS NOT NULL
  GROUP BY contract_id HAVING arg_max(action, change_id) = 'exclude_contract'
  UNION ALL
  SELECT 'RENEWAL', NULL, NULL, NULL, NULL, NULL, NULL,
         CASE WHEN count(*) > 0 THEN arg_max(coalesce(renewal_active, false), change_id) ELSE true END
  FROM scenario_changes WHERE action = 'set_renewal'
)
