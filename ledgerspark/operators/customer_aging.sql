-- uses: inst
WITH o AS (
  SELECT party_id, party_name, unpaid, due_date, DATE '2025-06-15' - due_date AS late
  FROM inst WHERE kind = 'RECEITA' AND (status IS NULL OR status <> 'ACQUITTED')
), c AS (
  SELECT party_id AS customer_id, max(party_name) AS customer_name,
         coalesce(sum(unpaid) FILTER (late <= 0), 0) AS not_due,
         coalesce(sum(unpaid) FILTER (late BETWEEN 1 AND 30), 0) AS days_1_30,
         coalesce(sum(unpaid) FILTER (late BETWEEN 31 AND 60), 0) AS days_31_60,
         coalesce(sum(unpaid) FILTER (late BETWEEN 61 AND 90), 0) AS days_61_90,
         coalesce(sum(unpaid) FILTER (late > 90), 0) AS days_over_90,
         coalesce(sum(unpaid) FILTER (due_date IS NULL), 0) AS no_due_date,
         coalesce(sum(unpaid) FILTER (late > 0), 0) AS overdue, sum(unpaid) AS total,
         count(*) AS installments, min(due_date) FILTER (late > 0) AS oldest_due
  FROM o GROUP BY party_id
)
SELECT rank() OVER (ORDER BY overdue DESC) AS position, * FROM c
