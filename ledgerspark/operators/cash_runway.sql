-- uses: runway_days
SELECT (SELECT coalesce(sum(balance), 0) FROM account_balances) AS balance,
       min(CASE WHEN running < 0 THEN d END) AS funding_date,
       coalesce(CAST(min(CASE WHEN running < 0 THEN d END) - DATE '2025-06-15' AS INTEGER), 999) AS runway_days
FROM runway_running
