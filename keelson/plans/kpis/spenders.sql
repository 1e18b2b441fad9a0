SELECT period, count(DISTINCT session_user_id) AS spenders
FROM periods LEFT JOIN fact ON session_day >= period_start AND is_spender
GROUP BY period
