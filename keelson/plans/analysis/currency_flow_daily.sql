SELECT day AS event_date, currency,
       coalesce(sum(amount) FILTER (paid), 0)::DECIMAL(38, 0) AS bought,
       coalesce(sum(amount) FILTER (NOT paid AND amount > 0), 0)::DECIMAL(38, 0) AS earned,
       coalesce(-sum(amount) FILTER (NOT paid AND amount < 0), 0)::DECIMAL(38, 0) AS spent,
       sum(amount)::DECIMAL(38, 0) AS net_flow
FROM (
    SELECT day, true AS paid, unnest(['silver', 'gold', 'free_xp']) AS currency,
           unnest([silver_amount, gold_amount, free_xp_amount]) AS amount
    FROM (SELECT DISTINCT * FROM purchases WHERE (usd_cost < 0) IS NOT TRUE)
    UNION ALL
    SELECT day, false, unnest(['silver', 'gold', 'free_xp', 'ranked_coin']),
           unnest([sc_amount, hc_amount, free_xp_amount, ranked_coin_amount])
    FROM (SELECT DISTINCT * FROM trades)
)
WHERE day IS NOT NULL AND amount != 0
GROUP BY day, currency
