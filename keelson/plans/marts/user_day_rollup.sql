SELECT user_id, day AS event_date,
       count(*) FILTER (table_name = 'session_started') AS session_starts,
       count(*) FILTER (table_name = 'login_attempt') AS login_count,
       count(*) FILTER (table_name = 'multiplayer_battle') AS battle_count,
       count(*) FILTER (table_name = 'in_app_purchase') AS purchase_count,
       count(*) FILTER (sc_amount < 0) AS ships_bought,
       count(*) FILTER (sc_amount > 0) AS ships_sold,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (table_name = 'session_started' AND user_is_spender) > 0 AS is_spender
FROM (
    SELECT DISTINCT table_name, event_id, user_id, day, sc_amount, usd_cost, user_is_spender
    FROM all_events
    WHERE table_name != 'new_user' AND user_id IS NOT NULL AND day IS NOT NULL
)
GROUP BY user_id, day
