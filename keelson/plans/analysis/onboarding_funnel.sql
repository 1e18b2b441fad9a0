WITH registered AS (
    SELECT user_id, min(event_timestamp) AS reached
    FROM registrations WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id
), started AS (
    SELECT user_id, min(event_timestamp) AS reached
    FROM registered u JOIN sessions USING (user_id) WHERE event_timestamp >= u.reached GROUP BY ALL
), battled AS (
    SELECT user_id, min(event_timestamp) AS reached
    FROM started u JOIN battles USING (user_id) WHERE event_timestamp >= u.reached GROUP BY ALL
), bought AS (
    SELECT user_id, min(event_timestamp) AS reached
    FROM battled u JOIN trades USING (user_id)
    WHERE event_timestamp >= u.reached AND sc_amount < 0 GROUP BY ALL
), paid AS (
    SELECT DISTINCT user_id
    FROM bought u JOIN purchases USING (user_id) WHERE event_timestamp >= u.reached
), steps AS (
    SELECT 1 AS step, 'registered' AS step_name, count(*) AS user_count FROM registered
    UNION ALL SELECT 2, 'session', count(*) FROM started
    UNION ALL SELECT 3, 'battle', count(*) FROM battled
    UNION ALL SELECT 4, 'ship_bought', count(*) FROM bought
    UNION ALL SELECT 5, 'purchase', count(*) FROM paid
)
SELECT *, user_count / nullif(lag(user_count) OVER (ORDER BY step), 0) AS share_of_previous
FROM steps
