SELECT line_id, status, if(status = 'bad_type', misfits, NULL) AS bad_columns,
       if(status = 'ok', object ->> 'event_timestamp', NULL)::TIMESTAMPTZ AS event_timestamp
FROM feed_lines
