-- The fields that differ between the two sides of each update.
SELECT
    log_position, field_name, trip_id,
    make_timestamp(ts_ms * 1000) AS changed_at,
    json_extract_string(to_json("before"), field_name) AS old_value,
    json_extract_string(to_json("after"), field_name) AS new_value,
    "before".current_status IS NOT DISTINCT FROM 'IDLE' AS after_completion
FROM (SELECT *, unnest(json_keys(to_json("after"))) AS field_name FROM ${trip_changes})
WHERE op = 'u'
    AND "before" IS NOT NULL
    AND field_name <> 'trip_id'
    AND old_value IS DISTINCT FROM new_value
