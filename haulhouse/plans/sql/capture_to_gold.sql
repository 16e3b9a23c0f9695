-- The material table of raw rows made straight from the log, ordered by log position.
WITH raw_haulage_trips AS (
    SELECT
        json_object('value', struct_insert("after", __deleted := 'false'))::TEXT AS raw_payload,
        '' AS file_name,
        log_position AS "row_number",
        make_timestamp(ts_ms * 1000) AS ingested_at
    FROM ${trip_changes}
    WHERE op <> 'd' AND "after" IS NOT NULL
)
SELECT * FROM ${gold_material_performance}
