SELECT period, product_name, count(*) AS purchase_count,
       count(*) FILTER (usd_cost < 0) AS refund_count, count(DISTINCT user_id) AS paying_users,
       coalesce(sum(usd_cost), 0)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY period), 0) AS revenue_share
FROM (SELECT DISTINCT * FROM purchases) JOIN periods ON day >= period_start
GROUP BY period, product_name
