WITH s AS (
  SELECT coalesce('id ' || customer.id, 'none') AS c, date_trunc('month', PARSE_DATE(sale_date))::DATE AS month,
         sum(coalesce(total, 0)) AS v
  FROM contract_sales WHERE PARSE_DATE(sale_date) IS NOT NULL GROUP BY 1, 2
), months AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM s), (SELECT max(month) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month
), first_sale AS (
  SELECT c, min(month) AS first FROM s GROUP BY c
), now AS (
  SELECT s.month, sum(s.v) AS revenue, count(*) AS clients,
         sum(s.v) FILTER (s.month = f.first) AS new_revenue,
         sum(s.v) FILTER (s.month > f.first AND p.c IS NULL) AS returning_revenue,
         sum(s.v - p.v) FILTER (s.v > p.v) AS expansion, sum(p.v - s.v) FILTER (s.v < p.v) AS contraction,
         count(*) FILTER (s.month = f.first) AS new_clients
  FROM s JOIN first_sale f USING (c) LEFT JOIN s p ON p.c = s.c AND p.month = s.month - INTERVAL 1 MONTH GROUP BY 1
), lost AS (
  SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, sum(p.v) AS churned_revenue, count(*) AS churned_clients
  FROM s p LEFT JOIN s ON p.c = s.c AND s.month = p.month + INTERVAL 1 MONTH WHERE s.c IS NULL GROUP BY 1
)
SELECT month, coalesce(revenue, 0) AS revenue, coalesce(clients, 0) AS clients, coalesce(new_revenue, 0) AS new_revenue,
       coalesce(returning_revenue, 0) AS returning_revenue, coalesce(expansion, 0) AS expansion,
       coalesce(contraction, 0) AS contraction, coalesce(churned_revenue, 0) AS churned_revenue,
       coalesce(new_clients, 0) AS new_clients, coalesce(churned_clients, 0) AS churned_clients,
       coalesce(churned_clients, 0) / nullif(lag(coalesce(clients, 0)) OVER (ORDER BY month), 0) * 100 AS churn_pct
FROM months LEFT JOIN now USING (month) LEFT JOIN lost USING (month)
