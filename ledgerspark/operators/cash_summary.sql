-- uses: alloc, real
WITH h AS (
  SELECT (SELECT coalesce(sum(net), 0) FROM real WHERE origin_kind = 'RECEITA' AND flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-14')
         + (SELECT coalesce(sum(unpaid), 0) FROM inst WHERE kind = 'RECEITA' AND status = 'PENDING' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30') AS inflow,
         (SELECT coalesce(sum(net), 0) FROM real WHERE origin_kind = 'DESPESA' AND flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-14')
         + (SELECT coalesce(sum(unpaid), 0) FROM inst WHERE kind = 'DESPESA' AND status = 'PENDING' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30') AS outflow
), o AS (
  SELECT
    coalesce(sum(CASE WHEN kind = 'RECEITA' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30' THEN unpaid END), 0) AS receivable_open,
    coalesce(sum(CASE WHEN kind = 'DESPESA' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30' THEN unpaid END), 0) AS payable_open,
    coalesce(sum(CASE WHEN kind = 'RECEITA' AND due_date < DATE '2025-06-15' THEN unpaid END), 0) AS receivable_overdue,
    coalesce(sum(CASE WHEN kind = 'DESPESA' AND due_date < DATE '2025-06-15' THEN unpaid END), 0) AS payable_overdue
  FROM inst WHERE status IS NULL OR status <> 'ACQUITTED'
), r AS (
  SELECT coalesce(sum(CASE WHEN origin_kind = 'RECEITA' THEN net END), 0) AS receivable_realized,
         coalesce(sum(CASE WHEN origin_kind = 'DESPESA' THEN net END), 0) AS payable_realized
  FROM real WHERE flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), e AS (
  SELECT coalesce(sum(CASE WHEN pnl_group IN ('Operating Costs', 'Operating Expenses', 'Revenue Deductions') THEN amount END), 0) AS operating_expense,
         coalesce(sum(CASE WHEN pnl_group IS NULL OR pnl_group NOT IN ('Operating Costs', 'Operating Expenses', 'Revenue Deductions') THEN amount END), 0) AS non_operating_expense
  FROM alloc_g WHERE kind = 'DESPESA' AND due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), d AS (
  SELECT due_date AS d, sum(CASE WHEN kind = 'RECEITA' THEN unpaid ELSE -unpaid END) AS day_net
  FROM inst WHERE (status IS NULL OR status <> 'ACQUITTED') AND due_date >= DATE '2025-06-15' GROUP BY 1
), w AS (
  SELECT d, (SELECT coalesce(sum(balance), 0) FROM account_balances) + sum(day_net) OVER (ORDER BY d) AS running FROM d
)
SELECT (SELECT coalesce(sum(balance), 0) FROM account_balances) AS balance, (SELECT max(paid_date) FROM stl) AS last_paid_date,
       h.inflow, h.outflow, h.inflow - h.outflow AS net, o.receivable_open, o.payable_open, r.receivable_realized,
       r.payable_realized, o.receivable_overdue, o.payable_overdue, e.operating_expense, e.non_operating_expense,
       coalesce((SELECT CAST(min(d) - DATE '2025-06-15' AS INTEGER) FROM w WHERE running < 0), 999) AS runway_days
FROM h, o, r, e
