WITH spans AS (
    SELECT session_user_id, min(session_day) AS first_day, unnest([1, 3, 7, 14]) AS days
    FROM fact
    GROUP BY session_user_id
)
SELECT days, session_user_id, count(*) AS battle_participation_count
FROM spans
JOIN fact USING (session_user_id)
JOIN registrations ON user_id = session_user_id
WHERE battle_day < first_day + days
GROUP BY ALL
