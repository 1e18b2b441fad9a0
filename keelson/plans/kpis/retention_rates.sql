SELECT days, count(DISTINCT session_user_id) FILTER (is_registered) AS new_user_count,
       count(DISTINCT battle_user_id) AS multiplayer_user_count,
       round((multiplayer_user_count * 1000)::BIGINT // nullif(new_user_count, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS retention_rate
FROM (VALUES (1), (3), (7)) spans(days)
LEFT JOIN fact ON session_day >= $as_of - days
GROUP BY days
