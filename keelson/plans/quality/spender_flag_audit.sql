SELECT flagged, paid, count(*) AS user_count, coalesce(sum(spent), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT EXISTS (FROM sessions WHERE user_id = u.user_id AND user_is_spender) AS flagged,
           EXISTS (FROM purchases WHERE user_id = u.user_id) AS paid,
           (SELECT sum(usd_cost) FROM (SELECT DISTINCT * FROM purchases)
            WHERE user_id = u.user_id) AS spent
    FROM (SELECT user_id FROM sessions UNION SELECT user_id FROM purchases) u
    WHERE user_id IS NOT NULL
)
GROUP BY flagged, paid
