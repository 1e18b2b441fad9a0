SELECT table_name AS destination, count(line_id) AS line_count,
       count(DISTINCT object ->> 'event_id') AS event_count,
       count((object ->> 'session_id') || (object ->> 'user_id')) AS keyed_lines
FROM event_tables LEFT JOIN (FROM feed_lines WHERE status = 'ok') USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'quarantine', count(*), NULL, NULL FROM feed_lines WHERE status != 'ok'
