WITH gaps AS (
    SELECT user_id, event_timestamp,
           epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) AS gap
    FROM (SELECT DISTINCT event_id, user_id, event_timestamp FROM battles)
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER w AS number
    FROM gaps
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
)
SELECT user_id, min(event_timestamp) AS first_battle_at, max(event_timestamp) AS last_battle_at,
       count(*) AS battle_count
FROM numbered
GROUP BY user_id, number
