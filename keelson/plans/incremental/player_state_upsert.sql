SELECT user_id, min(event_timestamp) OVER (PARTITION BY user_id) AS first_seen,
       event_timestamp AS last_seen, user_level, user_is_spender, user_clan_id, client_version
FROM sessions
WHERE user_id IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_id DESC) = 1
