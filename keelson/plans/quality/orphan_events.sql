SELECT DISTINCT table_name, event_id, user_id, session_id,
       if(join_key IS NULL, 'null_key', 'no_session') AS reason, usd_cost
FROM all_events ANTI JOIN sessions USING (join_key)
WHERE table_name IN ('multiplayer_battle', 'in_app_purchase', 'ship_transaction')
