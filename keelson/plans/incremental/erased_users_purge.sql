WITH judged AS (
    SELECT table_name, event_id, user_id,
           gdpr_processed_ts IS NOT NULL
               OR user_id IN (SELECT user_id FROM all_events WHERE gdpr_processed_ts IS NOT NULL)
               AS erased
    FROM all_events
)
SELECT table_name, count(event_id) AS rows_before, count(*) FILTER (erased) AS rows_deleted,
       rows_before - rows_deleted AS rows_after,
       count(DISTINCT user_id) FILTER (erased) AS users_deleted
FROM event_tables LEFT JOIN judged USING (table_name)
GROUP BY table_name
