SELECT period, count(DISTINCT session_user_id) AS spenders,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue,
       round((revenue * 1000)::BIGINT // nullif(spenders, 0) * 0.001, 2)::DECIMAL(36, 2) AS arrpu
FROM periods LEFT JOIN fact ON session_day >= period_start AND is_spender
GROUP BY period
