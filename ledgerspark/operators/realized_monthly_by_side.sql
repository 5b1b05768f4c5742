-- uses: real
SELECT date_trunc('month', flow_date)::DATE AS month, origin_kind, count(*) AS settlements, sum(gross) AS gross, sum(net) AS net
FROM real WHERE flow_date IS NOT NULL GROUP BY 1, 2
