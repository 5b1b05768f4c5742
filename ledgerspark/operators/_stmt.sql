-- uses: alloc
stmt_g AS (
  SELECT year(accrual_date) AS year,
    coalesce(sum(CASE WHEN kind = 'RECEITA' AND pnl_group = 'Operating Revenue' THEN amount END), 0) AS gr,
    coalesce(sum(CASE WHEN kind = 'DESPESA' AND pnl_group = 'Revenue Deductions' THEN amount END), 0) AS de,
    coalesce(sum(CASE WHEN kind = 'DESPESA' AND pnl_group = 'Operating Costs' THEN amount END), 0) AS co,
    coalesce(sum(CASE WHEN kind = 'DESPESA' AND pnl_group = 'Operating Expenses' THEN amount END), 0) AS ex,
    coalesce(sum(CASE WHEN kind = 'RECEITA' AND pnl_group = 'Financial Income and Expenses' THEN amount END), 0)
      - coalesce(sum(CASE WHEN kind = 'DESPESA' AND pnl_group = 'Financial Income and Expenses' THEN amount END), 0) AS fi,
    coalesce(sum(CASE WHEN kind = 'RECEITA' AND pnl_group = 'Other Non-Operating Income and Expenses' THEN amount END), 0)
      - coalesce(sum(CASE WHEN kind = 'DESPESA' AND pnl_group = 'Other Non-Operating Income and Expenses' THEN amount END), 0) AS ot
  FROM alloc_g WHERE accrual_date IS NOT NULL GROUP BY 1
),
stmt AS (
  SELECT year, gr AS gross_revenue, de AS deductions, gr - de AS net_revenue, co AS operating_costs,
         gr - de - co AS gross_profit, ex AS operating_expenses, gr - de - co - ex AS ebitda,
         fi AS financial_result, ot AS other_non_operating, gr - de - co - ex + fi + ot AS net_income
  FROM stmt_g
)
