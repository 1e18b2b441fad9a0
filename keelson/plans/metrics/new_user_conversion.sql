SELECT period, count(DISTINCT s.user_id) AS new_users, count(DISTINCT p.user_id) AS converted_users,
       round((converted_users * 1000)::BIGINT // nullif(new_users, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS conversion_rate
FROM periods
LEFT JOIN (FROM sessions SEMI JOIN registrations USING (user_id)) s ON s.day >= period_start
LEFT JOIN purchases p ON p.session_id = s.session_id AND p.user_id = s.user_id
GROUP BY period
