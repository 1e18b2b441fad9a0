SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour_start,
       platform, count(*) AS purchase_count, count(*) FILTER (usd_cost < 0) AS refund_count,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM (SELECT DISTINCT * FROM purchases WHERE day IS NOT NULL)
GROUP BY hour_start, platform
