SELECT event_id AS login_event_id, event_timestamp AS login_event_timestamp,
       event_uuid AS login_event_uuid, login_authentication_platform, login_successful,
       platform AS login_platform, sdk_version AS login_sdk_version,
       server_cluster AS login_server_cluster, row_number AS login_row_number,
       device_id AS login_device_id, login_attempt_id, server_version AS login_server_version,
       client_version AS login_client_version, user_id AS login_user_id,
       session_id AS login_session_id, join_key AS login_join_key
FROM logins
