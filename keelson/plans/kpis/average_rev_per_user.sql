WITH buyers AS (
    SELECT session_user_id, sum(usd_cost) AS spent, count(DISTINCT session_day) AS days
    FROM fact
    GROUP BY ALL
    HAVING count(purchase_day) > 0
)
SELECT session_user_id,
       round((spent * 1000)::BIGINT // nullif(days, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS average_rev_per_user
FROM buyers
