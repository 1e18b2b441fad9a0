WITH readings(reading, day) AS (
    VALUES ($as_of::VARCHAR, $as_of), (($as_of + 1)::VARCHAR, $as_of + 1),
           ('clock', timezone('UTC', now())::DATE)
)
SELECT reading, period, count(DISTINCT session_user_id) AS active_users,
       count(DISTINCT session_user_id) FILTER (is_registered) AS new_users,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM (SELECT reading, period, day - dates AS too_old FROM readings, periods)
LEFT JOIN fact ON session_day > too_old
GROUP BY reading, period
