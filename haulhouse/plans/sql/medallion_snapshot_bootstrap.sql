-- The history of raw rows made from the export and from the log. File 'log' beats file 'export'.
WITH raw_haulage_trips AS MATERIALIZED (
    SELECT
        json_object('value', struct_insert("after", __deleted := 'false'))::TEXT AS raw_payload,
        'log' AS file_name,
        log_position AS "row_number",
        make_timestamp(ts_ms * 1000) AS ingested_at
    FROM ${trip_changes}
    WHERE op <> 'd' AND "after" IS NOT NULL
    UNION ALL
    SELECT json_object('value', exported)::TEXT, 'export', trip_id, TIMESTAMP '2025-04-21'
    FROM (
        SELECT
            * REPLACE (
                epoch_us(load_timestamp) AS load_timestamp,
                epoch_us(dump_timestamp) AS dump_timestamp
            ),
            'false' AS __deleted
        FROM haulage_trips
    ) exported
), changes AS MATERIALIZED ${bronze_haulage_trips},
winners AS (
    SELECT DISTINCT ON (trip_id, current_status, event_timestamp) *
    FROM changes
    ORDER BY ingested_at DESC, source_file DESC
)
SELECT history.*, source_file = 'export' AS from_snapshot
FROM winners
JOIN ${history_of_changes} history
    ON history.trip_id = winners.trip_id
    AND history.current_status IS NOT DISTINCT FROM winners.current_status
    AND history.valid_from = winners.event_timestamp
