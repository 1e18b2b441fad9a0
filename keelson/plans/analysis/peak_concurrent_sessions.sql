WITH spans AS (
    SELECT day, date_trunc('minute', timezone('UTC', min(event_timestamp))) AS opens,
           timezone('UTC', max(event_timestamp)) AS closes,
           count(*) OVER (PARTITION BY day) AS session_count
    FROM all_events
    WHERE table_name IN ('session_started', 'multiplayer_battle', 'ship_transaction')
      AND join_key IS NOT NULL AND day IS NOT NULL
    GROUP BY session_id, user_id, day
)
SELECT day AS event_date, session_count, count(*) AS peak_sessions,
       timezone('UTC', minute) AS peak_at
FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS minute FROM spans)
GROUP BY day, session_count, minute
QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, minute) = 1
