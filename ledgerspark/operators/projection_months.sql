-- uses: scen
SELECT id AS projection_id, CAST(m AS DATE) AS month, strftime(m, '%Y-%m') AS year_month, type, monthly_value,
       CAST(date_diff('month', start_month, end_month) + 1 AS INTEGER) AS duration_months,
       monthly_value * (date_diff('month', start_month, end_month) + 1) AS projection_total
FROM scen, LATERAL (SELECT unnest(range(start_month, end_month + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m)
WHERE item = 'PROJECTION'
