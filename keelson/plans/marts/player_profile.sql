WITH activity AS (
    SELECT DISTINCT table_name, event_id, user_id, event_timestamp, session_id, usd_cost
    FROM all_events
    WHERE user_id IS NOT NULL
), favourites AS (
    SELECT user_id, ship_id
    FROM battles
    WHERE ship_id IS NOT NULL
    GROUP BY user_id, ship_id
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY count(DISTINCT event_id) DESC, ship_id) = 1
)
SELECT user_id,
       min(event_timestamp) FILTER (table_name = 'new_user') AS registered_at,
       max(event_timestamp) FILTER (table_name = 'session_started') AS last_session_at,
       min(event_timestamp) FILTER (table_name = 'in_app_purchase') AS first_purchase_at,
       count(DISTINCT session_id) FILTER (table_name = 'session_started') AS session_count,
       count(*) FILTER (table_name = 'login_attempt') AS login_count,
       count(*) FILTER (table_name = 'multiplayer_battle') AS battle_count,
       count(*) FILTER (table_name = 'in_app_purchase') AS purchase_count,
       count(*) FILTER (table_name = 'ship_transaction') AS ship_transaction_count,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue,
       any_value(ship_id) AS favourite_ship_id
FROM activity LEFT JOIN favourites USING (user_id)
GROUP BY user_id
