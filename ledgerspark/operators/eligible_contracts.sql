-- uses: renewals
SELECT id, customer_id, renewal_start, renewal_end, renewal_base FROM elig
