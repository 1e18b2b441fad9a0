WITH sizes AS (
    SELECT (SELECT count(*) FROM all_events) AS event_rows,
           (SELECT count(*) FROM (SELECT DISTINCT user_id FROM unregistered_sessions)) AS user_rows,
           (SELECT count(*) FROM fact) AS fact_rows
)
SELECT 'raw' AS stage, 1 AS finished_in, event_rows AS row_count FROM sizes
UNION ALL SELECT 'warehouse', 1, event_rows + user_rows FROM sizes
UNION ALL SELECT 'bi', 2, event_rows + user_rows + fact_rows FROM sizes
UNION ALL SELECT 'kpi', 2, NULL
