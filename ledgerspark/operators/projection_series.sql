-- uses: scen
WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
)
SELECT month,
  coalesce((SELECT sum(coalesce(monthly_value, 0)) FROM scen WHERE item = 'PROJECTION' AND type = 'entrada'
            AND start_month <= month AND end_month >= month), 0) AS inflow,
  coalesce((SELECT sum(coalesce(monthly_value, 0)) FROM scen WHERE item = 'PROJECTION' AND (type IS NULL OR type <> 'entrada')
            AND start_month <= month AND end_month >= month), 0) AS outflow
FROM months
