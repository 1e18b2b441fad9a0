SELECT day AS event_date, platform, client_version, count(*) AS attempts,
       count(*) FILTER (NOT login_successful) AS failures, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (login_successful IS NOT NULL)
           - count(DISTINCT user_id) FILTER (login_successful) AS locked_out_users,
       failures / attempts AS failure_rate
FROM (SELECT DISTINCT * FROM logins WHERE day IS NOT NULL)
GROUP BY day, platform, client_version
