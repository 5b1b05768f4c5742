SELECT DISTINCT id, PARSE_DATE(transfer_date) AS transfer_date, amount, from_account.id AS from_account_id,
       from_account.name AS from_account_name, to_account.id AS to_account_id, to_account.name AS to_account_name, description
FROM transfers
