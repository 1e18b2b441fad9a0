SELECT days, count(DISTINCT s.user_id) AS new_users, count(DISTINCT b.user_id) AS retained_users,
       round((retained_users * 1000)::BIGINT // nullif(new_users, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS retention_rate
FROM (VALUES (1), (3), (7), (30)) spans(days)
LEFT JOIN (FROM sessions SEMI JOIN registrations USING (user_id)) s
    ON s.day >= $as_of - days
LEFT JOIN battles b ON b.session_id = s.session_id AND b.user_id = s.user_id
GROUP BY days
