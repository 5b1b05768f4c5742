-- uses: renewals
WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
)
SELECT month, coalesce((SELECT sum(renewal_base) FROM renew WHERE renew_from <= month AND renewal_end >= month), 0) AS inflow
FROM months
