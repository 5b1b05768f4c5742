-- uses: metrics
SELECT contract_id, sales, first_sale, last_sale, last_month, months_billed, recurring, last_amount, renewal_base FROM metrics
