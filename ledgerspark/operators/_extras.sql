-- uses: renewals
extras AS (
  SELECT CAST(d AS DATE) AS month,
    coalesce((SELECT sum(coalesce(monthly_value, 0)) FROM scen WHERE item = 'PROJECTION' AND type = 'entrada'
              AND start_month <= d AND end_month >= d), 0)
    + coalesce((SELECT sum(renewal_base) FROM renew WHERE renew_from <= d AND renewal_end >= d), 0) AS extra_in,
    coalesce((SELECT sum(coalesce(monthly_value, 0)) FROM scen WHERE item = 'PROJECTION' AND (type IS NULL OR type <> 'entrada')
              AND start_month <= d AND end_month >= d), 0) AS extra_out
  FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)
)
