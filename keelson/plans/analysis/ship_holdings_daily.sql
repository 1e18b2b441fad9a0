SELECT user_id, ship_id, as_of AS holding_day, sum(-sign(sc_amount))::BIGINT AS quantity
FROM (SELECT DISTINCT as_of FROM history)
JOIN (SELECT DISTINCT * FROM trades) ON day <= as_of
WHERE user_id IS NOT NULL AND ship_id IS NOT NULL
GROUP BY user_id, ship_id, as_of
HAVING quantity > 0
