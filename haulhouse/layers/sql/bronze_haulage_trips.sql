-- The typed live rows of the raw table.
SELECT
    *,
    coalesce(
        CASE WHEN current_status IN ('LOADING', 'HAULING') THEN load_timestamp
             WHEN current_status IN ('DUMPING', 'IDLE') THEN dump_timestamp END
            + to_seconds((current_status IN ('HAULING', 'IDLE'))::INT),
        ingested_at
    ) AS event_timestamp
FROM (
    SELECT
        trip_id,
        unnest(json_transform(fields, '{
            "equipment_id": "TEXT", "operator_id": "TEXT",
            "source_location_id": "TEXT", "destination_location_id": "TEXT",
            "material_type": "TEXT", "current_status": "TEXT"
        }')),
        make_timestamp(integers[2]) AS load_timestamp,
        make_timestamp(integers[3]) AS dump_timestamp,
        false AS is_deleted,
        file_name AS source_file,
        "row_number" AS source_row_number,
        ingested_at
    FROM ${parsed_payloads}
    WHERE trip_id IS NOT NULL AND marker <> 'true'
)
