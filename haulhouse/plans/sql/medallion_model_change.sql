-- The full history, with the added fields of each winning row if its run already had them.
WITH winners AS (
    SELECT DISTINCT ON (trip_id, current_status, event_timestamp) *
    FROM ${changes_by_weekly_run}
    ORDER BY ingested_at DESC, source_file DESC, source_row_number DESC
), payloads AS (
    SELECT DISTINCT file_name AS source_file, "row_number" AS source_row_number, ingested_at, fields
    FROM ${parsed_payloads}
)
SELECT
    history.*,
    CASE WHEN run_no >= 2
              AND json_type(fields, '$.payload_tonnes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(fields ->> 'payload_tonnes' AS DOUBLE) END AS payload_tonnes,
    CASE WHEN run_no = 3 AND json_type(fields, '$.dispatch_note') = 'VARCHAR'
         THEN fields ->> 'dispatch_note' END AS dispatch_note
FROM winners
JOIN payloads USING (source_file, source_row_number, ingested_at)
JOIN ${silver_haulage_trips} history
    ON history.trip_id = winners.trip_id
    AND history.current_status IS NOT DISTINCT FROM winners.current_status
    AND history.valid_from = winners.event_timestamp
