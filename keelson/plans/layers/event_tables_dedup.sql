SELECT table_name, event_id, event_uuid, user_id, event_timestamp, count(*) OVER event AS copies
FROM all_events
WINDOW event AS (PARTITION BY table_name, event_uuid, if(event_uuid IS NULL, event_id, NULL))
QUALIFY row_number() OVER (
    event ORDER BY if(table_name = 'in_app_purchase', 0, TRY_CAST(event_id AS BIGINT)), event_id
) = 1
