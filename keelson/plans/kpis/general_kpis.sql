SELECT period,
       count(DISTINCT session_user_id) AS active_users,
       count(DISTINCT session_user_id) FILTER (is_registered) AS new_users,
       count(DISTINCT session_user_id) FILTER (is_spender) AS spenders,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue,
       (sum(usd_cost) FILTER (is_spender))::DECIMAL(28, 2) AS spender_revenue,
       round((revenue * 1000)::BIGINT // nullif(active_users, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS arpu,
       round((spender_revenue * 1000)::BIGINT // nullif(spenders, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS arrpu
FROM periods LEFT JOIN fact ON session_day >= period_start
GROUP BY period
