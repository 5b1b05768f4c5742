-- uses: stmt
WITH s AS (SELECT * FROM stmt WHERE year = 2025),
l(line, item) AS (VALUES (1, 'gross_revenue'), (2, 'deductions'), (3, 'net_revenue'), (4, 'operating_costs'),
  (5, 'gross_profit'), (6, 'operating_expenses'), (7, 'ebitda'), (8, 'financial_result'),
  (9, 'other_non_operating'), (10, 'net_income')),
v AS (
  SELECT l.line, l.item,
    coalesce(CASE l.line WHEN 1 THEN s.gross_revenue WHEN 2 THEN s.deductions WHEN 3 THEN s.net_revenue
      WHEN 4 THEN s.operating_costs WHEN 5 THEN s.gross_profit WHEN 6 THEN s.operating_expenses WHEN 7 THEN s.ebitda
      WHEN 8 THEN s.financial_result WHEN 9 THEN s.other_non_operating ELSE s.net_income END, 0) AS value,
    coalesce(s.gross_revenue, 0) AS gr
  FROM l LEFT JOIN s ON TRUE
)
SELECT CAST(line AS INTEGER) AS line, item, value, line IN (3, 5, 7, 10) AS subtotal,
       value / CASE WHEN gr = 0 THEN 1 ELSE gr END * 100 AS pct
FROM v
