SELECT day AS event_date, count(*) AS purchase_count, sum(cost)::DECIMAL(28, 2) AS booked_revenue,
       sum(if(is_test, cost, 0))::DECIMAL(28, 2) AS test_revenue,
       sum(if(is_test OR validated, 0, cost))::DECIMAL(28, 2) AS unvalidated_revenue,
       sum(if(validated AND NOT is_test, greatest(cost, 0), 0))::DECIMAL(28, 2) AS sales,
       sum(if(validated AND NOT is_test, least(cost, 0), 0))::DECIMAL(28, 2) AS refunds,
       sum(if(validated AND NOT is_test, cost, 0))::DECIMAL(28, 2) AS net_revenue
FROM (
    SELECT DISTINCT *, coalesce(usd_cost, 0) AS cost,
           (is_sandbox OR user_type = 'tester') IS TRUE AS is_test
    FROM purchases
)
GROUP BY day
