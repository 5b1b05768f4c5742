-- uses: inst
SELECT kind,
       CASE WHEN due_date IS NULL THEN 'no_due_date'
            WHEN DATE '2025-06-15' - due_date <= 0 THEN 'not_due'
            WHEN DATE '2025-06-15' - due_date <= 30 THEN '1-30'
            WHEN DATE '2025-06-15' - due_date <= 60 THEN '31-60'
            WHEN DATE '2025-06-15' - due_date <= 90 THEN '61-90'
            ELSE '90+' END AS bucket,
       count(*) AS installments, sum(unpaid) AS unpaid
FROM inst WHERE status IS NULL OR status <> 'ACQUITTED'
GROUP BY 1, 2
