SELECT account_id, account_name, account_type, active, balance FROM account_balances WHERE balance IS NOT NULL
