-- uses: inst
WITH late AS (
  SELECT kind, party_id, paid_date - due_date AS days,
         row_number() OVER (PARTITION BY kind, party_id ORDER BY paid_date - due_date) AS rn,
         count(*) OVER (PARTITION BY kind, party_id) AS n
  FROM inst WHERE party_id IS NOT NULL AND paid_date IS NOT NULL AND due_date IS NOT NULL
), usual AS (
  SELECT kind, party_id, days FROM late WHERE rn = (n + 1) // 2
), e AS (
  SELECT i.kind, i.unpaid,
         date_trunc('month', greatest(i.due_date + CAST(coalesce(u.days, 0) AS INTEGER), DATE '2025-06-15'))::DATE AS month
  FROM inst i LEFT JOIN usual u ON i.kind = u.kind AND i.party_id = u.party_id
  WHERE (i.status IS NULL OR i.status <> 'ACQUITTED') AND i.due_date >= DATE '2025-06-15'
), m AS (
  SELECT month, coalesce(sum(unpaid) FILTER (kind = 'RECEITA'), 0) AS inflow,
         coalesce(sum(unpaid) FILTER (kind = 'DESPESA'), 0) AS outflow
  FROM e GROUP BY month
)
SELECT month, inflow, outflow, inflow - outflow AS net,
       (SELECT coalesce(sum(balance), 0) FROM account_balances) + sum(inflow - outflow) OVER (ORDER BY month) AS balance
FROM m
