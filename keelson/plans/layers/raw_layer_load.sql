SELECT table_name, count(event_id) AS row_count,
       (SELECT count(*) + 1 FROM declared_columns d WHERE d.table_name = t.table_name)::INT
           AS column_count,
       count(join_key) AS keyed_rows, count(DISTINCT join_key) AS distinct_keys,
       min(join_key) AS min_key, max(join_key) AS max_key
FROM event_tables t LEFT JOIN all_events USING (table_name)
GROUP BY t.table_name
