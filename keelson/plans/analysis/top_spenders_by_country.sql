WITH spending AS (
    SELECT nullif(translate(
               trim(payment_country, ' '),
               'abcdefghijklmnopqrstuvwxyz',
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
           ), '') AS country,
           user_id, sum(usd_cost)::DECIMAL(28, 2) AS revenue
    FROM (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND usd_cost IS NOT NULL)
    GROUP BY ALL
)
SELECT country, row_number() OVER (market ORDER BY revenue DESC, user_id)::INT AS spender_rank,
       user_id, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM spending
WINDOW market AS (PARTITION BY country)
QUALIFY spender_rank <= 10
