SELECT p.event_id AS purchase_event_id, p.user_id, p.event_timestamp AS purchased_at,
       b.event_id AS battle_event_id, b.event_timestamp AS battle_at, b.ship_id,
       b.multiplayer_battle_mode
FROM purchases p
LEFT JOIN battles b ON b.user_id = p.user_id AND b.event_timestamp <= p.event_timestamp
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY battle_at DESC, b.event_id DESC) = 1
