-- One flat record per envelope of the captured table.
SELECT
    concat_ws('.', 'minecdc', source_schema, source_table) AS topic,
    log_position,
    key_trip_id,
    state.*,
    CASE WHEN op = 'd' THEN 'true' WHEN op <> 'd' THEN 'false' END AS __deleted
FROM (
    SELECT
        * RENAME (trip_id AS key_trip_id),
        CASE WHEN op = 'd' THEN "before" WHEN op <> 'd' THEN "after" END AS state
    FROM trip_change_log
)
WHERE source_schema = 'dispatch' AND source_table = 'haulage_trips'
