-- Silver rows with a null in a checked column.
SELECT
    trip_id, current_status, valid_from, ingested_at,
    concat_ws(
        ',',
        if(surrogate_key IS NULL, 'surrogate_key', NULL),
        if(trip_id IS NULL, 'trip_id', NULL),
        if(current_status IS NULL, 'current_status', NULL),
        if(truck_id IS NULL, 'truck_id', NULL),
        if(operator_id IS NULL, 'operator_id', NULL),
        if(pit_location IS NULL, 'pit_location', NULL),
        if(dump_location IS NULL, 'dump_location', NULL)
    ) AS null_columns,
    len(string_split(null_columns, ','))::INT AS null_count
FROM ${silver_haulage_trips}
WHERE null_columns <> ''
