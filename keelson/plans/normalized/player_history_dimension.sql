WITH instants AS (
    SELECT user_id, event_timestamp, user_is_spender, user_is_premium, user_clan_id
    FROM sessions
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY event_id DESC) = 1
), changes AS (
    SELECT * FROM instants
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
    QUALIFY row_number() OVER w = 1
        OR user_is_spender IS DISTINCT FROM lag(user_is_spender) OVER w
        OR user_is_premium IS DISTINCT FROM lag(user_is_premium) OVER w
        OR user_clan_id IS DISTINCT FROM lag(user_clan_id) OVER w
)
SELECT user_id, (row_number() OVER w)::INT AS version, event_timestamp AS valid_from,
       lead(event_timestamp) OVER w AS valid_to, user_is_spender, user_is_premium, user_clan_id
FROM changes
WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
