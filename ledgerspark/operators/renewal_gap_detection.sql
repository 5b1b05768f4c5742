-- uses: renewals
SELECT id, customer_id, renew_from, renewal_end, renewal_base FROM renew
