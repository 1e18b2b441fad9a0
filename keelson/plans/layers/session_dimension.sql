SELECT android_registration_id AS session_android_registration_id, event_id AS session_event_id,
       event_timestamp AS session_event_timestamp, event_uuid AS session_event_uuid,
       session_id AS session_session_id, user_id AS session_user_id,
       user_geo_location AS session_user_geo_location, user_is_spender AS session_user_is_spender,
       device_id AS session_device_id, server_version AS session_server_version,
       client_version AS session_client_version, join_key AS session_android_join_key
FROM sessions
