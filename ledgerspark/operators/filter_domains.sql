-- uses: inst
WITH v AS (
  SELECT DISTINCT 'CATEGORY' AS domain, n AS value FROM (SELECT unnest(categories).name AS n FROM inst) WHERE n IS NOT NULL
  UNION
  SELECT DISTINCT 'YEAR', CAST(year(due_date) AS VARCHAR) FROM inst WHERE kind = 'RECEITA' AND due_date IS NOT NULL
  UNION
  SELECT DISTINCT 'COST_CENTER', name FROM cost_centers WHERE name IS NOT NULL
)
SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY
         CASE WHEN domain = 'YEAR' THEN value END DESC NULLS LAST, value COLLATE "C") AS INTEGER) AS position
FROM v
