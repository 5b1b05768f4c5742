-- uses: stmt
SELECT CAST(year AS INTEGER) AS year, gross_revenue, deductions, net_revenue, operating_costs, gross_profit,
       operating_expenses, ebitda, financial_result, other_non_operating, net_income
FROM stmt
