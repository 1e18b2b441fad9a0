SELECT session_day, count(*) AS fact_rows, count(battle_id) AS battle_rows,
       count(purchase_id) AS purchase_rows, count(trade_id) AS ship_rows,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM fact
GROUP BY session_day
