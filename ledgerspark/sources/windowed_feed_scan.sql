-- uses: inst
SELECT CASE WHEN kind = 'RECEITA' THEN 'receivables' ELSE 'payables' END AS source, id, due_date AS date, total AS amount
FROM inst WHERE due_date BETWEEN DATE '2024-06-15' AND DATE '2026-06-15'
UNION ALL
SELECT 'contract_sales', id, PARSE_DATE(sale_date), total FROM contract_sales
WHERE PARSE_DATE(sale_date) BETWEEN DATE '2024-06-15' AND DATE '2026-06-15'
