SELECT session_user_id, count(DISTINCT battle_id) AS active_user_battle_participation
FROM fact
WHERE session_user_id IS NOT NULL AND session_day IS NOT NULL
GROUP BY ALL
