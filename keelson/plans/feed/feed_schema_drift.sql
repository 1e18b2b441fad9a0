SELECT table_name, json_key,
       CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN found = 'VARCHAR' THEN 'string'
            ELSE lower(found)
       END AS json_kind,
       data_type IS NOT NULL AS declared, count(*) AS line_count, min(line_id) AS first_line_id
FROM feed_fields
GROUP BY ALL
