WITH activity AS (
    SELECT user_id, day, user_is_spender FROM sessions
    UNION ALL BY NAME
    SELECT DISTINCT event_id, day, usd_cost FROM purchases WHERE user_id IS NOT NULL
)
SELECT as_of, period, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (user_is_spender) AS spenders,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue,
       round((revenue * 1000)::BIGINT // nullif(active_users, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS arpu
FROM history LEFT JOIN activity ON day > as_of - dates AND day <= as_of
GROUP BY as_of, period
