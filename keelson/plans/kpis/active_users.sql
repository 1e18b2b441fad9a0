SELECT period, count(DISTINCT session_user_id) AS active_user_count
FROM periods LEFT JOIN fact ON session_day >= period_start
GROUP BY period
