SELECT DISTINCT event_id, event_timestamp, multiplayer_battle_id, user_id, session_id, join_key
FROM battles
