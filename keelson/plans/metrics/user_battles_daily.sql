SELECT user_id, day AS event_date, count(DISTINCT event_id) AS battle_count,
       sum(battle_count) OVER (PARTITION BY user_id ORDER BY day)::BIGINT AS battles_to_date
FROM battles
WHERE user_id IS NOT NULL AND day IS NOT NULL
GROUP BY user_id, day
