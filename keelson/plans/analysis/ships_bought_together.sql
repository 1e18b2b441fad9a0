WITH bought AS (
    SELECT user_id, ship_id, count(*) OVER (PARTITION BY ship_id) AS buyers
    FROM trades
    WHERE user_id IS NOT NULL AND ship_id IS NOT NULL AND sc_amount < 0
    GROUP BY user_id, ship_id
)
SELECT a.ship_id AS ship_a, b.ship_id AS ship_b, count(*) AS both_buyers, a.buyers AS a_buyers,
       b.buyers AS b_buyers,
       count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.ship_id < b.ship_id
GROUP BY a.ship_id, b.ship_id, a.buyers, b.buyers
