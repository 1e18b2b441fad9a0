SELECT sha256(platform_purchase_key) AS receipt_hash, count(*) AS purchase_count,
       count(DISTINCT user_id) AS user_count, min(event_timestamp) AS first_used_at,
       max(event_timestamp) AS last_used_at,
       coalesce(sum(usd_cost) - max(usd_cost), 0)::DECIMAL(28, 2) AS revenue_at_risk
FROM (SELECT DISTINCT * FROM purchases)
WHERE platform_purchase_key != '' AND (usd_cost < 0) IS NOT TRUE
GROUP BY platform_purchase_key
HAVING count(*) > 1
