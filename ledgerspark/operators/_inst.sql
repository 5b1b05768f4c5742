inst_raw AS (
  SELECT 'RECEITA' AS kind, id, description, status, due_date, accrual_date, paid_date, created_at, updated_at,
         total, paid, unpaid, composition, value, categories, cost_centers,
         customer AS party, customer.id AS party_id, customer.name AS party_name
  FROM receivables
  UNION ALL
  SELECT 'DESPESA', id, description, status, due_date, accrual_date, paid_date, created_at, updated_at,
         total, paid, unpaid, composition, value, categories, cost_centers, supplier, supplier.id, supplier.name
  FROM payables
),
inst_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
    (CAST(description IS NOT NULL AS INT) + CAST(status IS NOT NULL AS INT) + CAST(due_date IS NOT NULL AS INT)
     + CAST(accrual_date IS NOT NULL AS INT) + CAST(paid_date IS NOT NULL AS INT) + CAST(total IS NOT NULL AS INT)
     + CAST(paid IS NOT NULL AS INT) + CAST(unpaid IS NOT NULL AS INT) + CAST(composition IS NOT NULL AS INT)
     + CAST(value IS NOT NULL AS INT) + CAST(categories IS NOT NULL AS INT)
     + CAST(cost_centers IS NOT NULL AS INT) + CAST(party IS NOT NULL AS INT)) DESC,
    description DESC NULLS LAST, status DESC NULLS LAST, due_date DESC NULLS LAST, accrual_date DESC NULLS LAST,
    paid_date DESC NULLS LAST, total DESC NULLS LAST, paid DESC NULLS LAST, unpaid DESC NULLS LAST,
    composition.gross DESC NULLS LAST, composition.net DESC NULLS LAST, composition.discount DESC NULLS LAST,
    composition.interest DESC NULLS LAST, composition.fine DESC NULLS LAST, value DESC NULLS LAST,
    categories DESC NULLS LAST, cost_centers DESC NULLS LAST, party_id DESC NULLS LAST, party_name DESC NULLS LAST) AS rn
  FROM inst_raw
),
inst AS (
  SELECT kind, id, description, upper(trim(status)) AS status,
         PARSE_DATE(due_date) AS due_date, PARSE_DATE(accrual_date) AS accrual_date, PARSE_DATE(paid_date) AS paid_date,
         created_at, updated_at,
         coalesce(total, 0) AS total, coalesce(paid, 0) AS paid, coalesce(unpaid, 0) AS unpaid,
         coalesce(composition.gross, value, 0) AS document_amount,
         CASE WHEN kind = 'DESPESA' THEN -coalesce(composition.gross, value, 0) ELSE coalesce(composition.gross, value, 0) END AS signed_document,
         party_id, nullif(trim(party_name), '') AS party_name, categories, cost_centers,
         coalesce(len(categories), 0) AS category_count
  FROM inst_ranked WHERE rn = 1
)
