SELECT user_id, min(event_timestamp) AS first_purchase_at,
       first(product_name ORDER BY event_timestamp, event_id) AS first_product,
       max(event_timestamp) AS last_purchase_at, count(*) AS purchase_count,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND day IS NOT NULL)
GROUP BY user_id
