-- The export with each trip's last logged change applied.
WITH last_changes AS (
    SELECT DISTINCT ON (trip_id) * FROM ${trip_changes} ORDER BY log_position DESC
)
SELECT *, NULL::BIGINT AS last_position FROM haulage_trips ANTI JOIN last_changes USING (trip_id)
UNION ALL
SELECT
    trip_id, "after".equipment_id, "after".operator_id,
    "after".source_location_id, "after".destination_location_id,
    make_timestamp("after".load_timestamp), make_timestamp("after".dump_timestamp),
    "after".material_type, "after".current_status, log_position
FROM last_changes
WHERE op <> 'd'
