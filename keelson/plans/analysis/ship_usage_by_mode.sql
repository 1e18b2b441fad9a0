SELECT period, multiplayer_battle_mode, ship_tier, ship_id,
       count(DISTINCT event_id) AS entry_count, count(DISTINCT user_id) AS player_count,
       entry_count / sum(entry_count) OVER bracket AS pick_share,
       rank() OVER (bracket ORDER BY entry_count DESC)::INT AS usage_rank
FROM periods JOIN battles ON day >= period_start
WHERE ship_id IS NOT NULL
GROUP BY period, multiplayer_battle_mode, ship_tier, ship_id
WINDOW bracket AS (PARTITION BY period, multiplayer_battle_mode, ship_tier)
