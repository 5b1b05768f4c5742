-- uses: inst
SELECT kind, id, status, accrual_date, due_date, strftime(accrual_date, '%Y-%m') AS accrual_month,
       strftime(due_date, '%Y-%m') AS due_month, total, unpaid, signed_document
FROM inst
