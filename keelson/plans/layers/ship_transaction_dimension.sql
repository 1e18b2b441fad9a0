SELECT event_id AS ship_trans_event_id, event_timestamp AS ship_trans_event_timestamp,
       event_uuid AS ship_trans_event_uuid, sc_amount AS ship_trans_sc_amount,
       session_id AS ship_trans_session_id, ship_id AS ship_trans_ship_id,
       ship_name AS ship_trans_ship_name, ship_nation AS ship_trans_ship_nation,
       ship_premium AS ship_trans_ship_premium, ship_tier AS ship_trans_ship_tier,
       ship_type AS ship_trans_ship_type, transaction_id AS ship_trans_transaction_id,
       user_id AS ship_trans_user_id, is_free_gift AS ship_trans_is_free_gift,
       ship_limited AS ship_trans_ship_limited, join_key AS ship_trans_join_key
FROM trades
