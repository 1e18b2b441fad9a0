WITH cohorts AS (
    SELECT user_id, min(day) AS cohort_day, unnest(range(31))::INT AS day_offset
    FROM registrations WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_day, day_offset, count(DISTINCT c.user_id) AS cohort_size,
       count(DISTINCT s.user_id) AS returned_users, returned_users / cohort_size AS retention
FROM cohorts c LEFT JOIN sessions s ON s.user_id = c.user_id AND s.day = cohort_day + day_offset
WHERE cohort_day + day_offset <= $as_of
GROUP BY cohort_day, day_offset
