WITH users AS (
    SELECT max(user_level) AS user_level, $as_of - max(day) >= 14 AS lapsed
    FROM sessions
    WHERE user_id IS NOT NULL AND day <= $as_of
    GROUP BY user_id
)
SELECT user_level, count(*) AS user_count, count(*) FILTER (lapsed) AS lapsed_users,
       lapsed_users / user_count AS dropoff_rate
FROM users
WHERE user_level IS NOT NULL
GROUP BY user_level
