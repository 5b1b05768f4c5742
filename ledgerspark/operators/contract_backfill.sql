-- uses: backfill
SELECT id, source, number, status, start_date, next_due_date, customer_id, customer_name FROM backfill
