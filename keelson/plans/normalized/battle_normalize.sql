WITH entries AS (
    SELECT *,
           count(*) OVER (PARTITION BY multiplayer_battle_id, map_id) AS maps,
           count(*) OVER (PARTITION BY multiplayer_battle_id, multiplayer_battle_mode) AS modes,
           count(*) OVER (PARTITION BY multiplayer_battle_id, multiplayer_battle_type) AS kinds
    FROM (SELECT DISTINCT * FROM battles WHERE multiplayer_battle_id IS NOT NULL)
)
SELECT multiplayer_battle_id, min(event_timestamp) AS started_at,
       any_value(map_id ORDER BY maps DESC, map_id) AS map_id,
       any_value(multiplayer_battle_mode ORDER BY modes DESC, multiplayer_battle_mode)
           AS multiplayer_battle_mode,
       any_value(multiplayer_battle_type ORDER BY kinds DESC, multiplayer_battle_type)
           AS multiplayer_battle_type,
       count(DISTINCT map_id) > 1 OR count(DISTINCT multiplayer_battle_mode) > 1
           OR count(DISTINCT multiplayer_battle_type) > 1 AS conflicting,
       count(DISTINCT user_id) AS player_count, count(*) AS event_count
FROM entries
GROUP BY multiplayer_battle_id
