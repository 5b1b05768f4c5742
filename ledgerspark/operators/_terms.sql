-- uses: backfill, metrics
terms_j AS (
  SELECT b.id, b.status, b.customer_id, b.next_due_date, coalesce(m.sales, 0) AS sales,
         coalesce(m.months_billed, 0) AS months_billed, coalesce(m.recurring, false) AS recurring, m.last_sale,
         coalesce(m.renewal_base, 0) AS renewal_base,
         coalesce(m.last_sale > b.next_due_date, false) AS sale_after_due,
         coalesce(CAST(m.last_month + INTERVAL 1 MONTH AS DATE),
                  CAST(date_trunc('month', b.next_due_date + INTERVAL 1 MONTH) AS DATE)) AS renewal_start
  FROM backfill b LEFT JOIN metrics m ON b.id = m.contract_id
),
terms AS (
  SELECT *, CAST(renewal_start + INTERVAL 11 MONTH AS DATE) AS renewal_end,
         coalesce(status = 'ATIVO' AND recurring AND renewal_base > 0 AND renewal_start IS NOT NULL, false) AS eligible
  FROM terms_j
)
