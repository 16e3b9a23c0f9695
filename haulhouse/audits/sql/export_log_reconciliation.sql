-- Each trip's first logged change against its exported row.
WITH first_changes AS (
    SELECT DISTINCT ON (trip_id) trip_id, log_position, op, "before" AS b
    FROM ${trip_changes}
    ORDER BY log_position
), compared AS (
    SELECT
        c.*,
        e.trip_id IS NOT NULL AS exported,
        [name FOR name IN map_keys(differs) IF differs[name]] AS names
    FROM first_changes c LEFT JOIN haulage_trips e ON e.trip_id = c.trip_id,
    LATERAL (SELECT MAP {
        'current_status': b.current_status IS DISTINCT FROM e.current_status,
        'destination_location_id':
            b.destination_location_id IS DISTINCT FROM e.destination_location_id,
        'dump_timestamp': b.dump_timestamp IS DISTINCT FROM epoch_us(e.dump_timestamp),
        'equipment_id': b.equipment_id IS DISTINCT FROM e.equipment_id,
        'load_timestamp': b.load_timestamp IS DISTINCT FROM epoch_us(e.load_timestamp),
        'material_type': b.material_type IS DISTINCT FROM e.material_type,
        'operator_id': b.operator_id IS DISTINCT FROM e.operator_id,
        'source_location_id': b.source_location_id IS DISTINCT FROM e.source_location_id
    } AS differs)
)
SELECT
    trip_id, log_position, op,
    CASE WHEN op = 'c' AND exported THEN 'already_exported'
         WHEN op IN ('u', 'd') AND NOT exported THEN 'not_exported'
         WHEN op = 'u' AND b IS NOT NULL AND len(names) > 0 THEN 'differs' END AS problem,
    if(problem = 'differs', list_aggregate(names, 'string_agg', ','), NULL) AS differing_fields
FROM compared
WHERE problem IS NOT NULL
