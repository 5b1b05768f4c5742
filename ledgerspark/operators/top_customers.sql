-- uses: inst
WITH r AS (
  SELECT coalesce(party_name, party_id, '(Sem cliente)') AS label, total FROM inst
  WHERE kind = 'RECEITA' AND due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), g AS (SELECT label, sum(total) AS amount FROM r GROUP BY label),
t AS (SELECT coalesce(sum(total), 0) AS t FROM r)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, label) AS INTEGER) AS rank, label, amount,
       CASE WHEN t > 0 THEN CAST(amount AS DOUBLE) / CAST(t AS DOUBLE) * 100 ELSE 0 END AS pct
FROM g, t ORDER BY amount DESC, label LIMIT 5
