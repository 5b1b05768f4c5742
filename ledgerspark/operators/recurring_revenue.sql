-- uses: inst
WITH s AS (
  SELECT coalesce(sum(coalesce(total, 0)), 0) AS mrr, count(DISTINCT customer.name) AS clients
  FROM contract_sales WHERE PARSE_DATE(sale_date) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), a AS (
  SELECT coalesce(sum(total), 0) AS acc FROM inst
  WHERE kind = 'RECEITA' AND accrual_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
)
SELECT mrr, 12 * mrr AS arr, clients, CASE WHEN clients > 0 THEN CAST(mrr AS DOUBLE) / clients ELSE 0 END AS ticket,
       greatest(acc - mrr, 0) AS non_recurring
FROM s, a
