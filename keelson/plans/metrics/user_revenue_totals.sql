SELECT period, user_id, count(*) AS purchase_count, sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM periods JOIN (SELECT DISTINCT * FROM purchases) ON day >= period_start
WHERE user_id IS NOT NULL
GROUP BY ALL
