-- uses: extras, real
WITH h AS (
  SELECT (SELECT coalesce(sum(net), 0) FROM real WHERE origin_kind = 'RECEITA' AND flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-14')
         + (SELECT coalesce(sum(unpaid), 0) FROM inst WHERE kind = 'RECEITA' AND status = 'PENDING' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30') AS inflow,
         (SELECT coalesce(sum(net), 0) FROM real WHERE origin_kind = 'DESPESA' AND flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-14')
         + (SELECT coalesce(sum(unpaid), 0) FROM inst WHERE kind = 'DESPESA' AND status = 'PENDING' AND due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-30') AS outflow
), d AS (
  SELECT due_date AS d, sum(CASE WHEN kind = 'RECEITA' THEN unpaid ELSE -unpaid END) AS day_net
  FROM inst WHERE (status IS NULL OR status <> 'ACQUITTED') AND due_date >= DATE '2025-06-15' GROUP BY 1
), w AS (
  SELECT d, (SELECT coalesce(sum(balance), 0) FROM account_balances) + sum(day_net) OVER (ORDER BY d) AS running FROM d
), e AS (SELECT * FROM extras WHERE month = DATE '2025-06-01')
SELECT h.inflow + e.extra_in AS inflow, h.outflow + e.extra_out AS outflow,
       (h.inflow + e.extra_in) - (h.outflow + e.extra_out) AS net, e.extra_in AS extra_inflow, e.extra_out AS extra_outflow,
       (SELECT coalesce(sum(balance), 0) FROM account_balances) AS balance,
       coalesce((SELECT CAST(min(d) - DATE '2025-06-15' AS INTEGER) FROM w WHERE running < 0), 999) AS runway_days
FROM h, e
