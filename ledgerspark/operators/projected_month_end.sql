-- uses: runway_days
SELECT date_trunc('month', d)::DATE AS month, arg_max(running, d) AS balance
FROM runway_running
WHERE EXISTS (SELECT 1 FROM runway_running WHERE running < 0)
GROUP BY 1
