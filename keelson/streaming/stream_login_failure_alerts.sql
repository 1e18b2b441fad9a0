WITH failures AS (
    SELECT DISTINCT event_id, user_id, event_timestamp,
           to_timestamp((floor(epoch(event_timestamp) / 300) - unnest([0, 1])) * 300)
               AS window_start
    FROM logins
    WHERE NOT login_successful AND user_id IS NOT NULL AND day IS NOT NULL
)
SELECT user_id, window_start, count(*) AS failure_count, max(event_timestamp) AS last_failure_at
FROM failures
GROUP BY user_id, window_start
HAVING failure_count >= 5
