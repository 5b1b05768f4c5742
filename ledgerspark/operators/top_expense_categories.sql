-- uses: inst
WITH due AS (
  SELECT * FROM inst WHERE due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), p AS (
  SELECT total, list_filter(list_transform(categories, lambda x: trim(x.name)), lambda n: n IS NOT NULL AND n <> '') AS names
  FROM due WHERE kind = 'DESPESA'
), shares AS (
  SELECT unnest(names) AS label, CAST(total AS DOUBLE) / len(names) AS share FROM p WHERE len(names) > 0
  UNION ALL
  SELECT '(Sem categoria)', CAST(total AS DOUBLE) FROM p WHERE names IS NULL OR len(names) = 0
), g AS (SELECT label, sum(share) AS amount FROM shares GROUP BY label),
b AS (SELECT coalesce(sum(CASE WHEN kind = 'DESPESA' THEN total END), 0) AS pb,
             coalesce(sum(CASE WHEN kind = 'RECEITA' THEN total END), 0) AS rb FROM due)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, label) AS INTEGER) AS rank, label, amount,
       CASE WHEN pb > 0 THEN amount / CAST(pb AS DOUBLE) * 100 ELSE 0 END AS pct_expenses,
       CASE WHEN rb > 0 THEN amount / CAST(rb AS DOUBLE) * 100 ELSE 0 END AS pct_receivables
FROM g, b ORDER BY amount DESC, label LIMIT 10
