SELECT count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (user_is_spender) AS spender_count
FROM unregistered_sessions
