WITH session_dimension AS (
    SELECT android_registration_id AS session_android_registration_id, event_id AS session_event_id,
           event_timestamp AS session_event_timestamp, event_uuid AS session_event_uuid,
           session_id AS session_session_id, user_id AS session_user_id,
           user_geo_location AS session_user_geo_location,
           user_is_spender AS session_user_is_spender, device_id AS session_device_id,
           server_version AS session_server_version, client_version AS session_client_version,
           join_key AS session_android_join_key
    FROM sessions
), battle_dimension AS (
    SELECT event_id AS multiplayer_event_id, event_timestamp AS multiplayer_event_timestamp,
           event_uuid AS multiplayer_event_uuid, map_id AS multiplayer_map_id,
           map_name AS multiplayer_map_name, multiplayer_battle_id, multiplayer_battle_mode,
           multiplayer_battle_team, multiplayer_battle_type,
           challenge_id_1 AS multiplayer_challenge_id_1,
           challenge_id_2 AS multiplayer_challenge_id_2,
           challenge_id_3 AS multiplayer_challenge_id_3, team_id AS multiplayer_team_id,
           user_id AS multiplayer_user_id, session_id AS multiplayer_session_id,
           join_key AS multiplayer_join_key
    FROM battles
), purchase_dimension AS (
    SELECT event_timestamp AS in_app_event_timestamp, hc_product_value AS in_app_hc_product_value,
           hc_product_value_bonus AS in_app_hc_product_value_bonus, event_id AS in_app_event_id,
           in_app_purchase_id, is_sandbox AS in_app_is_sandbox,
           payment_country AS in_app_payment_country, platform AS in_app_platform,
           platform_purchase_key AS in_app_platform_purchase_key,
           product_name AS in_app_product_name, real_currency_amount AS in_app_real_currency_amount,
           real_currency_type AS in_app_real_currency_type, usd_cost AS in_app_usd_cost,
           free_xp_amount AS in_app_free_xp_amount, silver_amount AS in_app_silver_amount,
           gold_amount AS in_app_gold_amount, is_freetrial AS in_app_is_freetrial,
           user_id AS in_app_user_id, session_id AS in_app_session_id, join_key AS in_app_join_key
    FROM purchases
), ship_transaction_dimension AS (
    SELECT event_id AS ship_trans_event_id, event_timestamp AS ship_trans_event_timestamp,
           event_uuid AS ship_trans_event_uuid, sc_amount AS ship_trans_sc_amount,
           session_id AS ship_trans_session_id, ship_id AS ship_trans_ship_id,
           ship_name AS ship_trans_ship_name, ship_nation AS ship_trans_ship_nation,
           ship_premium AS ship_trans_ship_premium, ship_tier AS ship_trans_ship_tier,
           ship_type AS ship_trans_ship_type, transaction_id AS ship_trans_transaction_id,
           user_id AS ship_trans_user_id, is_free_gift AS ship_trans_is_free_gift,
           ship_limited AS ship_trans_ship_limited, join_key AS ship_trans_join_key
    FROM trades
)
SELECT *, timezone('UTC', session_event_timestamp)::DATE AS session_day
FROM session_dimension
LEFT JOIN battle_dimension ON multiplayer_join_key = session_android_join_key
LEFT JOIN purchase_dimension ON in_app_join_key = session_android_join_key
LEFT JOIN ship_transaction_dimension ON ship_trans_join_key = session_android_join_key
