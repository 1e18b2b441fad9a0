WITH events AS (
    SELECT DISTINCT table_name, event_id, session_id, user_id, event_timestamp, day
    FROM all_events
    WHERE join_key IS NOT NULL AND day IS NOT NULL
),
steps AS (
    SELECT (session_id, user_id) AS session, table_name AS step,
           first(day) OVER in_order AS session_day, lag(table_name) OVER in_order AS previous,
           lead(table_name) OVER in_order AS next,
           epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order) AS gap
    FROM events
    WINDOW in_order AS (
        PARTITION BY session_id, user_id
        ORDER BY event_timestamp, list_position(
            ['new_user', 'login_attempt', 'session_started', 'multiplayer_battle',
             'in_app_purchase', 'ship_transaction'], table_name), event_id
    )
),
moves AS (
    SELECT session_day, session, coalesce(previous, 'entry') AS from_step, step AS to_step, gap
    FROM steps
    UNION ALL
    SELECT session_day, session, step, 'exit', NULL FROM steps WHERE next IS NULL
)
SELECT session_day, from_step, to_step, count(*) AS transition_count,
       count(DISTINCT session) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY session_day, from_step) AS share,
       median(gap) / 1e6 AS median_gap_seconds
FROM moves
GROUP BY session_day, from_step, to_step
