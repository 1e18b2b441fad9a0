WITH firsts AS (
    SELECT user_id, campaign_instance, day AS first_day
    FROM registrations
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) = 1
)
SELECT campaign_instance, days, count(DISTINCT u.user_id) AS user_count,
       count(DISTINCT p.user_id) AS paying_users,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue,
       round((revenue * 1000)::BIGINT // nullif(user_count, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS revenue_per_user
FROM (SELECT *, unnest([1, 7, 30]) AS days FROM firsts) u
LEFT JOIN (SELECT DISTINCT * FROM purchases) p
    ON p.user_id = u.user_id AND p.day >= first_day AND p.day < first_day + days
WHERE first_day + days - 1 <= $as_of
GROUP BY campaign_instance, days
