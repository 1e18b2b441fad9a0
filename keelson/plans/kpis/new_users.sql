SELECT period, count(DISTINCT session_user_id) AS new_user_count
FROM periods LEFT JOIN fact ON session_day >= period_start AND is_registered
GROUP BY period
