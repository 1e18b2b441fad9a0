SELECT user_id, user_is_spender, join_key AS user_join_key
FROM unregistered_sessions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_id DESC) = 1
