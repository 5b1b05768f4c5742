-- uses: stmt
WITH sales AS (
  SELECT coalesce(sum(CASE WHEN year(PARSE_DATE(sale_date)) = 2025 THEN coalesce(total, 0) END), 0) AS s,
         coalesce(sum(CASE WHEN year(PARSE_DATE(sale_date)) = 2024 THEN coalesce(total, 0) END), 0) AS p
  FROM contract_sales
), st AS (
  SELECT coalesce(max(ebitda), 0) AS ebitda, coalesce(max(gross_revenue), 0) AS gr FROM stmt WHERE year = 2025
), g AS (
  SELECT CASE WHEN p > 0 THEN (CAST(s AS DOUBLE) / CAST(p AS DOUBLE) - 1) * 100 END AS growth,
         CASE WHEN gr > 0 THEN ebitda / gr * 100 ELSE 0 END AS margin
  FROM sales, st
)
SELECT growth, margin, growth + margin AS score, growth + margin >= 40 AS passes FROM g
