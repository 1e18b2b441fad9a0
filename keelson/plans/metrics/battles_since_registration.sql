WITH users AS (
    SELECT user_id, min(day) AS registration_day
    FROM registrations WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT users.user_id, registration_day,
       count(DISTINCT event_id) FILTER (day < registration_day + 1) AS battles_1d,
       count(DISTINCT event_id) FILTER (day < registration_day + 3) AS battles_3d,
       count(DISTINCT event_id) FILTER (day < registration_day + 7) AS battles_7d,
       count(DISTINCT event_id) FILTER (day < registration_day + 14) AS battles_14d
FROM users LEFT JOIN battles ON battles.user_id = users.user_id AND day >= registration_day
GROUP BY users.user_id, registration_day
