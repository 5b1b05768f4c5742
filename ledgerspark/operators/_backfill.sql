backfill_sales AS (
  SELECT id AS sale_id, contract_id, PARSE_DATE(sale_date) AS d, customer.id AS cid, customer.name AS cname
  FROM contract_sales WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
),
backfill AS (
  SELECT id, 'LANDED' AS source, number, upper(trim(status)) AS status, PARSE_DATE(start_date) AS start_date,
         PARSE_DATE(next_due_date) AS next_due_date, customer.id AS customer_id, customer.name AS customer_name
  FROM contracts
  UNION ALL
  SELECT contract_id, 'SALES', 0,
         CASE WHEN min(CASE WHEN d >= DATE '2025-06-15' THEN d END) IS NOT NULL THEN 'ATIVO' ELSE 'INATIVO' END,
         min(d), min(CASE WHEN d >= DATE '2025-06-15' THEN d END),
         arg_max(cid, (d IS NULL, d, sale_id)), arg_max(cname, (d IS NULL, d, sale_id))
  FROM backfill_sales GROUP BY contract_id
)
