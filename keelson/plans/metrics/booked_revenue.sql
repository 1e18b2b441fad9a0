SELECT period, count(event_id) AS purchase_count, count(DISTINCT user_id) AS paying_users,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM periods LEFT JOIN (SELECT DISTINCT * FROM purchases) ON day >= period_start
GROUP BY period
