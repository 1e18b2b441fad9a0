WITH days AS (
    SELECT table_name, day, count(DISTINCT event_id) AS event_count
    FROM (SELECT table_name, $as_of - 36 + unnest(range(37))::INT AS day FROM event_tables)
    LEFT JOIN all_events USING (table_name, day)
    GROUP BY table_name, day
)
SELECT table_name, day AS event_date, event_count, usual_count,
       CASE WHEN event_count < usual_count / 2 THEN 'drop'
            WHEN event_count > usual_count * 2 THEN 'spike' END AS alert
FROM days d, LATERAL (
    SELECT median(event_count)::BIGINT AS usual_count FROM days
    WHERE table_name = d.table_name AND d.day - day BETWEEN 1 AND 7
)
WHERE day >= $as_of - 29
