SELECT event_id AS multiplayer_event_id, event_timestamp AS multiplayer_event_timestamp,
       event_uuid AS multiplayer_event_uuid, map_id AS multiplayer_map_id,
       map_name AS multiplayer_map_name, multiplayer_battle_id, multiplayer_battle_mode,
       multiplayer_battle_team, multiplayer_battle_type,
       challenge_id_1 AS multiplayer_challenge_id_1, challenge_id_2 AS multiplayer_challenge_id_2,
       challenge_id_3 AS multiplayer_challenge_id_3, team_id AS multiplayer_team_id,
       user_id AS multiplayer_user_id, session_id AS multiplayer_session_id,
       join_key AS multiplayer_join_key
FROM battles
