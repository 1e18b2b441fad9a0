SELECT session_user_id, (min(purchase_day) - min(session_day))::INT AS period_length_day
FROM fact
WHERE purchase_day IS NOT NULL
GROUP BY ALL
