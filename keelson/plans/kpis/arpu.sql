SELECT period, count(DISTINCT session_user_id) AS active_users,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue,
       round((revenue * 1000)::BIGINT // nullif(active_users, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS arpu
FROM periods LEFT JOIN fact ON session_day >= period_start
GROUP BY period
