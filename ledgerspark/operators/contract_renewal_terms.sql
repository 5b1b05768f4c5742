-- uses: terms
SELECT id, status, customer_id, next_due_date, sales, months_billed, recurring, last_sale, renewal_base,
       sale_after_due, renewal_start, renewal_end, eligible
FROM terms
