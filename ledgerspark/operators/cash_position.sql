-- uses: stl
SELECT (SELECT coalesce(sum(balance), 0) FROM account_balances) AS balance,
       (SELECT count(balance) FROM account_balances) AS accounts,
       (SELECT max(paid_date) FROM stl) AS last_paid_date
