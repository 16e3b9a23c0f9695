-- Each run's winners: the operator comes from the first run only, the tonnes from the second.
WITH winners AS (
    SELECT DISTINCT ON (trip_id, current_status, event_timestamp, run_no = 1) *
    FROM ${changes_by_weekly_run}
    ORDER BY ingested_at DESC, source_file DESC, source_row_number DESC
), weighed AS (
    SELECT DISTINCT
        file_name AS source_file,
        "row_number" AS source_row_number,
        ingested_at,
        try_cast(fields ->> 'payload_tonnes' AS DOUBLE) AS tonnes
    FROM ${parsed_payloads}
    WHERE json_type(fields, '$.payload_tonnes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT
    trip_id, current_status, event_timestamp,
    last(equipment_id ORDER BY run_no) AS equipment_id,
    max(operator_id) FILTER (run_no = 1) AS operator_id,
    max(tonnes) FILTER (run_no > 1) AS payload_tonnes,
    max(ingested_at) AS ingested_at
FROM winners LEFT JOIN weighed USING (source_file, source_row_number, ingested_at)
GROUP BY ALL
