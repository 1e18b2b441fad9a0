WITH buyers AS (
    SELECT user_id, min(day) AS first_purchase_day
    FROM purchases WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT buyers.user_id, first_purchase_day, count(DISTINCT event_id) AS battle_count
FROM buyers LEFT JOIN battles ON battles.user_id = buyers.user_id AND day <= first_purchase_day
GROUP BY ALL
