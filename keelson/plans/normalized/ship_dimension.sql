WITH sightings AS (
    SELECT ship_id, ship_name, ship_nation, ship_type, ship_tier, ship_premium,
           row_number() OVER (ORDER BY event_timestamp NULLS FIRST, table_name, event_id::BIGINT)
               AS recency
    FROM all_events
    WHERE ship_id IS NOT NULL
)
SELECT ship_id, arg_max(ship_name, recency) AS ship_name,
       arg_max(ship_nation, recency) AS ship_nation, arg_max(ship_type, recency) AS ship_type,
       arg_max(ship_tier, recency) AS ship_tier, arg_max(ship_premium, recency) AS ship_premium,
       count(DISTINCT ship_name) AS name_variants
FROM sightings
GROUP BY ship_id
