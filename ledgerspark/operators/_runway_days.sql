-- uses: inst
runway_days AS (
  SELECT due_date AS d,
         sum(CASE WHEN kind = 'RECEITA' THEN unpaid ELSE -unpaid END) AS day_net
  FROM inst WHERE (status IS NULL OR status <> 'ACQUITTED') AND due_date >= DATE '2025-06-15'
  GROUP BY due_date
),
runway_running AS (
  SELECT d, (SELECT coalesce(sum(balance), 0) FROM account_balances)
            + sum(day_net) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM runway_days
)
