SELECT session_id, user_id,
       min(event_timestamp) FILTER (table_name = 'session_started') AS started_at,
       max(event_timestamp) AS last_event_at,
       count(*) FILTER (table_name = 'session_started' AND user_is_spender) > 0 AS is_spender,
       count(*) FILTER (table_name = 'login_attempt') AS login_count,
       count(*) FILTER (table_name = 'multiplayer_battle') AS battle_count,
       count(*) FILTER (table_name = 'in_app_purchase') AS purchase_count,
       count(*) FILTER (table_name = 'ship_transaction') AS ship_transaction_count,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT DISTINCT table_name, event_id, session_id, user_id, event_timestamp, user_is_spender,
           usd_cost
    FROM all_events SEMI JOIN sessions USING (session_id, user_id)
    WHERE table_name != 'new_user'
)
GROUP BY session_id, user_id
