-- Codes in use that their master list lacks.
SELECT
    field_name, code,
    count(*) AS trips,
    min(load_timestamp) AS first_load,
    max(load_timestamp) AS last_load
FROM ${standardised_trips} UNPIVOT (code FOR field_name IN (
    truck_id AS equipment_id,
    operator_id,
    pit_location AS source_location_id,
    dump_location AS destination_location_id
))
WHERE CASE field_name
    WHEN 'equipment_id' THEN code NOT IN (SELECT equipment_id FROM truck_roster)
    WHEN 'operator_id' THEN code NOT IN (SELECT operator_id FROM operator_roster)
    ELSE code NOT IN (SELECT location_id FROM site_locations) END
GROUP BY ALL
