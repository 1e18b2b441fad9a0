SELECT join_key, session_id, user_id, count(*) OVER (PARTITION BY join_key) AS pair_count,
       count(*) AS row_count
FROM all_events
WHERE join_key IS NOT NULL
GROUP BY join_key, session_id, user_id
QUALIFY pair_count > 1
