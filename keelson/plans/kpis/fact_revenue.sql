SELECT period, sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM periods LEFT JOIN fact ON session_day >= period_start
GROUP BY period
