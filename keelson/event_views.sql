-- The relations that the jobs' SQL definitions share.
--
-- DuckDB divides decimals as doubles. The definitions therefore write x / n to two places as
-- round((x * 1000)::BIGINT // n * 0.001, 2), which cuts off after the third place and is exact.
WITH
-- The event tables with their UTC day and join key, repeated rows included.
sessions AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS day, session_id || user_id AS join_key
    FROM session_started
),
registrations AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS day, session_id || user_id AS join_key
    FROM new_user
),
logins AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS day, session_id || user_id AS join_key
    FROM login_attempt
),
battles AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS day, session_id || user_id AS join_key
    FROM multiplayer_battle
),
purchases AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS day, session_id || user_id AS join_key
    FROM in_app_purchase
),
trades AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS day, session_id || user_id AS join_key
    FROM ship_transaction
),
event_tables(table_name) AS (
    VALUES ('session_started'), ('new_user'), ('login_attempt'), ('multiplayer_battle'),
           ('in_app_purchase'), ('ship_transaction')
),
all_events AS (
    SELECT 'session_started' AS table_name, * FROM sessions
    UNION ALL BY NAME SELECT 'new_user' AS table_name, * FROM registrations
    UNION ALL BY NAME SELECT 'login_attempt' AS table_name, * FROM logins
    UNION ALL BY NAME SELECT 'multiplayer_battle' AS table_name, * FROM battles
    UNION ALL BY NAME SELECT 'in_app_purchase' AS table_name, * FROM purchases
    UNION ALL BY NAME SELECT 'ship_transaction' AS table_name, * FROM trades
),
unregistered_sessions AS (
    SELECT * FROM sessions ANTI JOIN registrations USING (user_id)
),
-- The columns of the wide fact that the KPIs use, with every combination of rows.
fact AS (
    SELECT s.user_id AS session_user_id, s.day AS session_day, s.user_is_spender AS is_spender,
           s.user_id IN (SELECT user_id FROM registrations) AS is_registered,
           s.event_id AS start_id, b.event_id AS battle_id, b.user_id AS battle_user_id,
           b.day AS battle_day, p.event_id AS purchase_id, p.user_id AS purchase_user_id,
           p.day AS purchase_day, p.usd_cost, t.event_id AS trade_id, t.ship_name, t.sc_amount
    FROM sessions s
    LEFT JOIN battles b ON b.join_key = s.join_key
    LEFT JOIN purchases p ON p.join_key = s.join_key
    LEFT JOIN trades t ON t.join_key = s.join_key
),
layer_sizes AS (
    WITH sizes AS (
        SELECT table_name, count(event_id) AS row_count
        FROM event_tables LEFT JOIN all_events USING (table_name)
        GROUP BY table_name
        UNION ALL
        SELECT 'user_id', count(*) FROM (SELECT DISTINCT user_id FROM unregistered_sessions)
    )
    SELECT 'raw' AS layer, * FROM sizes WHERE table_name != 'user_id'
    UNION ALL SELECT 'warehouse', * FROM sizes
    UNION ALL
    SELECT 'bi', 'd_' || replace(table_name, 'login_attempt', 'login'), row_count FROM sizes
    UNION ALL SELECT 'bi', 'f_multi_ships', count(*) FROM fact
),
periods AS (
    SELECT period, dates, $as_of - dates + 1 AS period_start
    FROM (VALUES ('daily', 2), ('weekly', 8), ('monthly', 31)) lengths(period, dates)
),
history AS (
    SELECT $as_of - 29 + unnest(range(30))::INT AS as_of, period, dates FROM periods
),
-- The feed's top-level keys with their declared types, and each line's outcome.
declared_columns AS (
    SELECT DISTINCT table_name, column_name AS json_key, data_type
    FROM information_schema.columns JOIN event_tables USING (table_name)
),
feed_objects AS (
    SELECT line_id, table_name, TRY_CAST(payload AS JSON) AS object
    FROM landing_feed JOIN event_tables USING (table_name)
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
),
feed_fields AS (
    SELECT line_id, f.table_name, e.key AS json_key, e.type AS found, e.value ->> '$' AS text,
           data_type
    FROM feed_objects f
    JOIN LATERAL json_each(f.object) e ON true
    LEFT JOIN declared_columns d ON d.table_name = f.table_name AND d.json_key = e.key
),
feed_misfits AS (
    SELECT line_id, string_agg(json_key, ',' ORDER BY json_key) AS misfits
    FROM feed_fields
    WHERE found != 'NULL' AND data_type IS NOT NULL AND CASE data_type
        WHEN 'VARCHAR' THEN found = 'VARCHAR'
        WHEN 'BOOLEAN' THEN found = 'BOOLEAN'
        WHEN 'BIGINT' THEN found LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'DECIMAL(18,2)' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND TRY_CAST(text AS DECIMAL(18, 2)) = TRY_CAST(text AS DECIMAL(38, 20))
        ELSE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{6}Z')
            AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
    END IS NOT TRUE
    GROUP BY line_id
),
feed_lines AS (
    SELECT l.line_id, l.table_name, object, misfits, CASE
        WHEN t.table_name IS NULL THEN 'unknown_table'
        WHEN object IS NULL THEN 'malformed'
        WHEN (object ->> 'event_id') IS NULL THEN 'no_event_id'
        WHEN misfits IS NOT NULL THEN 'bad_type'
        ELSE 'ok'
    END AS status
    FROM landing_feed l
    LEFT JOIN event_tables t ON t.table_name = l.table_name
    LEFT JOIN feed_objects o ON o.line_id = l.line_id
    LEFT JOIN feed_misfits m ON m.line_id = l.line_id
)
