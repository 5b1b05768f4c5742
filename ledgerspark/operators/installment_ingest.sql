-- uses: inst
SELECT kind, id, description, status, due_date, accrual_date, paid_date, created_at, updated_at, total, paid, unpaid,
       document_amount, signed_document, party_id, party_name, categories, cost_centers, category_count,
       (due_date IS NOT NULL AND due_date < DATE '2025-06-15'
        AND (status IS NULL OR status NOT IN ('PAGO', 'RECEBIDO', 'QUITADO'))) AS overdue
FROM inst
