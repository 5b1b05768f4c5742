-- uses: real
SELECT 'INSTALLMENT' AS source, kind, id FROM inst
WHERE len(list_filter(cost_centers, lambda x: x.name IN ('Support'))) > 0
  AND len(list_filter(categories, lambda x: x.name IN ('Payroll', 'Cloud Hosting'))) > 0
UNION ALL
SELECT 'REALIZED', origin_kind, id FROM real
WHERE first_cost_center_name IN ('Support') AND first_category_name IN ('Payroll', 'Cloud Hosting')
