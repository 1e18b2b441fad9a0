WITH arrivals AS (
    SELECT DISTINCT table_name, event_id,
           timezone('UTC', collect_inserted_timestamp)::DATE AS arrival_day,
           epoch_us(collect_inserted_timestamp) - epoch_us(event_timestamp) AS delay
    FROM all_events
    WHERE table_name NOT IN ('login_attempt', 'in_app_purchase')
)
SELECT table_name, arrival_day, count(*) AS event_count, count(*) - count(delay) AS untimed,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600000000) AS over_hour,
       count(*) FILTER (delay > 86400000000) AS over_day
FROM arrivals
GROUP BY table_name, arrival_day
