WITH raw AS MATERIALIZED (
    SELECT table_name, user_id, join_key, usd_cost, 1 AS present FROM all_events
    UNION ALL
    SELECT table_name, object ->> 'user_id', (object ->> 'session_id') || (object ->> 'user_id'),
           if(table_name = 'in_app_purchase', object ->> 'usd_cost', NULL)::DECIMAL(18, 2), 1
    FROM feed_lines
    WHERE status = 'ok'
),
sizes AS (
    SELECT table_name, count(present) AS row_count, sum(usd_cost)::DECIMAL(28, 2) AS revenue
    FROM event_tables LEFT JOIN raw USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'user_id', count(*), NULL
    FROM (SELECT DISTINCT user_id FROM raw WHERE table_name = 'session_started')
    ANTI JOIN (SELECT user_id FROM raw WHERE table_name = 'new_user') USING (user_id)
)
SELECT 'warehouse' AS layer, * FROM sizes
UNION ALL
SELECT 'bi', 'd_' || replace(table_name, 'login_attempt', 'login'), row_count, revenue FROM sizes
UNION ALL
SELECT 'bi', 'f_multi_ships', count(*), sum(p.usd_cost)::DECIMAL(28, 2)
FROM raw s
LEFT JOIN raw b ON b.join_key = s.join_key AND b.table_name = 'multiplayer_battle'
LEFT JOIN raw p ON p.join_key = s.join_key AND p.table_name = 'in_app_purchase'
LEFT JOIN raw t ON t.join_key = s.join_key AND t.table_name = 'ship_transaction'
WHERE s.table_name = 'session_started'
