SELECT period, count(DISTINCT r.user_id) AS registered_users,
       count(DISTINCT r.user_id) FILTER (earlier.user_id IS NULL) AS first_time_users
FROM periods
LEFT JOIN registrations r ON r.day >= period_start
LEFT JOIN registrations earlier ON earlier.user_id = r.user_id AND earlier.day < period_start
GROUP BY period
