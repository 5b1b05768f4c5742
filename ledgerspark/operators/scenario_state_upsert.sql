-- uses: scen
SELECT item, id, name, type, start_month, end_month, monthly_value, renewal_active FROM scen
