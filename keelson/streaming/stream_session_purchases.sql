SELECT DISTINCT s.event_id AS session_event_id, p.event_id AS purchase_event_id, user_id,
       session_id, s.event_timestamp AS started_at, p.event_timestamp AS purchased_at, usd_cost
FROM sessions s JOIN purchases p USING (session_id, user_id)
WHERE epoch_us(p.event_timestamp) - epoch_us(s.event_timestamp) BETWEEN 0 AND 86400000000
