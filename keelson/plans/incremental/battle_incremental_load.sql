WITH loaded AS (
    SELECT DISTINCT event_id, day, timezone('UTC', collect_inserted_timestamp)::DATE AS arrival
    FROM battles
)
SELECT day AS event_date, count(*) AS row_count, count(*) FILTER (arrival > day) AS late_rows,
       max(CASE WHEN arrival > $as_of - 1 THEN 3 WHEN arrival = $as_of - 1 THEN 2 ELSE 1 END)
           AS last_run
FROM loaded
GROUP BY day
