WITH starts AS (
    SELECT event_id AS start_id, count(*) AS copies FROM sessions GROUP BY ALL
), fanned AS (
    SELECT session_day, start_id, count(*) AS n, sum(usd_cost) AS spent FROM fact GROUP BY ALL
), booked AS (
    SELECT session_day AS day, sum(usd_cost) AS once
    FROM (SELECT DISTINCT session_day, purchase_id, usd_cost FROM fact)
    GROUP BY ALL
)
SELECT session_day, sum(copies)::BIGINT AS session_rows, sum(n)::BIGINT AS fact_rows,
       max(n // copies) AS max_fanout, sum(spent)::DECIMAL(28, 2) AS fact_revenue,
       max(once)::DECIMAL(28, 2) AS single_revenue
FROM fanned JOIN starts USING (start_id) JOIN booked ON day IS NOT DISTINCT FROM session_day
GROUP BY session_day
