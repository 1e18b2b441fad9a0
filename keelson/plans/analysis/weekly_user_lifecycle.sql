WITH weeks AS (
    SELECT date_trunc('week', $as_of)::DATE - 56 + 7 * unnest(range(9))::INT AS week_start
), users AS (
    SELECT week_start, user_id, bool_or(day >= week_start) AS now,
           bool_or(day BETWEEN week_start - 7 AND week_start - 1) AS last_week,
           bool_or(day < week_start) AS earlier
    FROM weeks
    LEFT JOIN sessions ON user_id IS NOT NULL AND day < least(week_start + 7, $as_of + 1)
    GROUP BY week_start, user_id
)
SELECT week_start, count(*) FILTER (now) AS active_users,
       count(*) FILTER (now AND NOT earlier) AS first_time_users,
       count(*) FILTER (now AND last_week) AS retained_users,
       count(*) FILTER (now AND earlier AND NOT last_week) AS returning_users,
       count(*) FILTER (last_week AND NOT now) AS lapsed_users
FROM users
GROUP BY week_start
