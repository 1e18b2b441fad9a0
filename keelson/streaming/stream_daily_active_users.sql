SELECT day AS event_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (user_is_spender) AS spenders,
       count(DISTINCT user_id) FILTER (first_day = day) AS new_users
FROM sessions
LEFT JOIN (SELECT user_id, min(day) AS first_day FROM registrations GROUP BY ALL) USING (user_id)
WHERE user_id IS NOT NULL AND day IS NOT NULL
GROUP BY day
