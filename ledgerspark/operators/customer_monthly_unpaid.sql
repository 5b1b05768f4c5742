-- uses: inst
SELECT party_id AS customer_id, date_trunc('month', due_date)::DATE AS month, sum(unpaid) AS unpaid, count(*) AS installments
FROM inst WHERE kind = 'RECEITA' AND party_id IS NOT NULL AND due_date IS NOT NULL GROUP BY 1, 2
