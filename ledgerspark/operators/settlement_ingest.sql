-- uses: stl
SELECT id, installment_id, event_type, paid_date, gross, net, signed_gross, created_at, updated_at FROM stl
