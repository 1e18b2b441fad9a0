WITH changes AS MATERIALIZED (
    SELECT object ->> 'event_id' AS event_id, arg_max(object, line_id) AS latest
    FROM feed_lines
    WHERE table_name = 'in_app_purchase' AND status = 'ok'
    GROUP BY ALL
)
SELECT event_id, latest ->> 'user_id' AS user_id,
       (latest ->> 'event_timestamp')::TIMESTAMPTZ AS event_timestamp,
       (latest ->> 'usd_cost')::DECIMAL(18, 2) AS usd_cost,
       (latest ->> 'validated')::BOOLEAN AS validated,
       if(event_id IN (SELECT event_id FROM purchases), 'replaced', 'inserted') AS origin
FROM changes
UNION
SELECT event_id, user_id, event_timestamp, usd_cost, validated, 'kept'
FROM purchases ANTI JOIN changes USING (event_id)
