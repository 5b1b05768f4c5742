-- uses: real
bridge AS (
  SELECT (SELECT coalesce(sum(balance), 0) FROM account_balances) AS b,
         (SELECT max(paid_date) FROM stl) AS l
)
