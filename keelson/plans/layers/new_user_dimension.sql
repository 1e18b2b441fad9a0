SELECT birth_year AS user_birth_year, email AS user_email, event_timestamp AS user_event_timestamp,
       event_uuid AS user_event_uuid, event_id AS user_event_id, gender AS user_gender,
       user_country, user_id AS user_user_id, user_level, user_name, user_score, user_server,
       user_xp, user_region, user_geo, user_clan_id, user_type, user_clan_level, user_ingame_id,
       session_id AS user_session_id, join_key AS user_join_key
FROM registrations
