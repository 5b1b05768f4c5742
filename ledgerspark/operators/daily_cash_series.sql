-- uses: bridge
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
), r AS (
  SELECT flow_date AS date,
         coalesce(sum(CASE WHEN origin_kind = 'RECEITA' THEN net END), 0) AS ri,
         coalesce(sum(CASE WHEN origin_kind = 'DESPESA' THEN net END), 0) AS ro
  FROM real WHERE flow_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY 1
), p AS (
  SELECT due_date AS date,
         coalesce(sum(CASE WHEN kind = 'RECEITA' THEN unpaid END), 0) AS pi,
         coalesce(sum(CASE WHEN kind = 'DESPESA' THEN unpaid END), 0) AS po
  FROM inst WHERE status = 'PENDING' AND due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY 1
), cut AS (
  SELECT coalesce(max(date), DATE '2025-05-31') AS c FROM r
), j AS (
  SELECT days.date, coalesce(ri, 0) AS ri, coalesce(ro, 0) AS ro, coalesce(pi, 0) AS pi, coalesce(po, 0) AS po, cut.c
  FROM days LEFT JOIN r USING (date) LEFT JOIN p USING (date) CROSS JOIN cut
)
SELECT date,
       CASE WHEN date <= c THEN ri ELSE pi END AS inflow,
       CASE WHEN date <= c THEN ro ELSE po END AS outflow,
       CASE WHEN date <= c THEN ri - ro ELSE pi - po END AS net,
       (SELECT b FROM bridge)
         + sum(ri - ro) OVER (ORDER BY date) - sum(ri - ro) OVER ()
         + sum(CASE WHEN date > c THEN pi - po ELSE 0 END) OVER (ORDER BY date) AS balance
FROM j
