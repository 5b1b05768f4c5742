-- uses: inst, stl
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT due_date AS d FROM inst UNION ALL SELECT accrual_date FROM inst UNION ALL SELECT paid_date FROM inst
    UNION ALL SELECT paid_date FROM stl)
), days AS (
  SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, strftime(date, '%Y-%m') AS year_month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(day(date) AS INTEGER) AS day, strftime(date, '%A') AS weekday
FROM days
