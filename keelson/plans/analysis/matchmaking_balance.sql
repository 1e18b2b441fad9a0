WITH seats AS (
    SELECT *, multiplayer_battle_team = 'red' AS is_red
    FROM battles
    WHERE multiplayer_battle_id || user_id IS NOT NULL AND day IS NOT NULL
      AND multiplayer_battle_team IN ('red', 'blue')
    QUALIFY row_number() OVER (
        PARTITION BY multiplayer_battle_id, user_id ORDER BY event_timestamp, event_id
    ) = 1
),
matches AS (
    SELECT min(day) AS battle_day,
           first(multiplayer_battle_mode ORDER BY event_timestamp, event_id) AS mode,
           count(*) FILTER (is_red) AS red, count(*) FILTER (NOT is_red) AS blue,
           abs(avg(ship_tier) FILTER (is_red) - avg(ship_tier) FILTER (NOT is_red)) AS tier_gap,
           abs(avg(user_level) FILTER (is_red) - avg(user_level) FILTER (NOT is_red)) AS level_gap
    FROM seats
    GROUP BY multiplayer_battle_id
)
SELECT battle_day, mode AS multiplayer_battle_mode, count(*) AS battle_count,
       count(*) FILTER (red > 0 AND blue > 0) AS two_sided,
       count(*) FILTER (red > 0 AND blue > 0 AND red != blue) AS uneven,
       avg(tier_gap) AS mean_tier_gap, avg(level_gap) AS mean_level_gap
FROM matches
GROUP BY battle_day, mode
