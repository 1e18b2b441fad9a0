WITH earlier AS (
    SELECT DISTINCT table_name, event_id::VARCHAR AS event_id, day, user_id, user_is_spender,
           usd_cost
    FROM all_events
),
changes AS MATERIALIZED (
    SELECT table_name, object ->> 'event_id' AS event_id, arg_max(object, line_id) AS latest
    FROM feed_lines
    WHERE status = 'ok'
    GROUP BY ALL
),
versions AS (
    SELECT false AS is_after, * FROM earlier
    UNION ALL
    SELECT true, * FROM earlier ANTI JOIN changes USING (table_name, event_id)
    UNION ALL
    SELECT true, table_name, event_id,
           timezone('UTC', (latest ->> 'event_timestamp')::TIMESTAMPTZ)::DATE, latest ->> 'user_id',
           TRY_CAST(latest ->> 'user_is_spender' AS BOOLEAN),
           TRY_CAST(latest ->> 'usd_cost' AS DECIMAL(18, 2))
    FROM changes
),
measures(measure, table_name) AS (
    VALUES ('active_users', 'session_started'), ('spenders', 'session_started'),
           ('registrations', 'new_user'), ('battle_entries', 'multiplayer_battle'),
           ('purchases', 'in_app_purchase'), ('revenue', 'in_app_purchase')
),
figures AS (
    SELECT is_after, day, measure, CASE
        WHEN measure IN ('active_users', 'registrations') THEN count(DISTINCT user_id)
        WHEN measure = 'spenders' THEN count(DISTINCT user_id) FILTER (user_is_spender)
        WHEN measure = 'revenue' THEN sum(usd_cost)
        ELSE count(*)
    END AS value
    FROM versions JOIN measures USING (table_name)
    WHERE day IS NOT NULL
    GROUP BY is_after, day, measure
)
SELECT day AS event_date, measure,
       coalesce(sum(value) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS value_before,
       coalesce(sum(value) FILTER (is_after), 0)::DECIMAL(28, 2) AS value_after,
       (value_after - value_before)::DECIMAL(28, 2) AS difference
FROM figures
GROUP BY day, measure
HAVING value_after != value_before
