SELECT session_user_id, ship_name AS ship_trans_ship_name, session_day AS session_event_timestamp,
       count(*) AS ship_quantity
FROM fact
WHERE ship_name IS NOT NULL AND sc_amount < 0
GROUP BY ALL
