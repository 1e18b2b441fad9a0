SELECT day AS event_date, if(sc_amount < 0, 'bought', 'sold') AS direction, ship_name,
       count(DISTINCT event_id) AS transaction_count,
       rank() OVER (PARTITION BY day, direction ORDER BY transaction_count DESC)::INT
           AS popularity_rank
FROM trades
WHERE ship_name IS NOT NULL AND day IS NOT NULL AND sc_amount != 0
GROUP BY day, direction, ship_name
