SELECT user_id, user_geo_location, user_is_spender, join_key FROM unregistered_sessions
