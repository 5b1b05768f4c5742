metrics_s AS (
  SELECT id, contract_id, PARSE_DATE(sale_date) AS d, coalesce(total, 0) AS t FROM contract_sales
  WHERE contract_id IS NOT NULL AND PARSE_DATE(sale_date) IS NOT NULL
),
metrics_a AS (
  SELECT contract_id, count(*) AS sales, min(d) AS first_sale, max(d) AS last_sale,
         date_trunc('month', max(d))::DATE AS last_month,
         CAST(date_diff('month', date_trunc('month', min(d)), date_trunc('month', max(d))) + 1 AS INTEGER) AS months_billed,
         arg_max(t, (d, id)) AS last_amount
  FROM metrics_s GROUP BY contract_id
),
metrics AS (
  SELECT a.contract_id, a.sales, a.first_sale, a.last_sale, a.last_month, a.months_billed, a.sales >= 4 AS recurring,
         a.last_amount,
         round(CAST((SELECT coalesce(sum(t), 0) FROM metrics_s s WHERE s.contract_id = a.contract_id
                AND s.d >= a.last_month - INTERVAL 2 MONTH) AS DECIMAL(38, 10)) / least(3, a.months_billed), 2) AS renewal_base
  FROM metrics_a a
)
