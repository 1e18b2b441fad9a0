WITH spans AS (
    SELECT session_user_id, min(session_day) AS first_day, min(purchase_day) AS last_day
    FROM fact
    WHERE purchase_day IS NOT NULL
    GROUP BY ALL
)
SELECT session_user_id, count(*) AS login_amount
FROM spans JOIN fact USING (session_user_id)
WHERE session_day BETWEEN first_day AND last_day
GROUP BY ALL
