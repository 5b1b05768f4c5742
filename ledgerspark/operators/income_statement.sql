-- uses: stmt
SELECT coalesce(max(gross_revenue), 0) AS gross_revenue, coalesce(max(deductions), 0) AS deductions,
       coalesce(max(net_revenue), 0) AS net_revenue, coalesce(max(operating_costs), 0) AS operating_costs,
       coalesce(max(gross_profit), 0) AS gross_profit, coalesce(max(operating_expenses), 0) AS operating_expenses,
       coalesce(max(ebitda), 0) AS ebitda, coalesce(max(financial_result), 0) AS financial_result,
       coalesce(max(other_non_operating), 0) AS other_non_operating, coalesce(max(net_income), 0) AS net_income
FROM stmt WHERE year = 2025
