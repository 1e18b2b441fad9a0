WITH activity AS (
    SELECT DISTINCT table_name, event_id, user_id, day, platform, user_region, usd_cost,
           unnest(['day', 'week', 'month']) AS grain
    FROM all_events
    WHERE table_name IN ('session_started', 'in_app_purchase')
        AND user_id IS NOT NULL AND day IS NOT NULL
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start,
       ['platform_region', 'platform', 'region', 'total'][grouping(platform, user_region) + 1]
           AS breakdown,
       platform, user_region,
       count(DISTINCT user_id) FILTER (table_name = 'session_started') AS active_users,
       count(DISTINCT user_id) FILTER (table_name = 'in_app_purchase') AS paying_users,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue
FROM activity
GROUP BY grain, period_start, CUBE (platform, user_region)
