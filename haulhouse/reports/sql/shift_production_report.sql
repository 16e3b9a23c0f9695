-- Completed trips per whole shift, pit and material.
SELECT
    time_bucket(INTERVAL 12 HOUR, load_timestamp, INTERVAL 6 HOUR) AS shift_start,
    pit_location, material_type, shift,
    count(*) AS trips,
    count(DISTINCT truck_id) AS trucks,
    coalesce(sum(rated_tonnes), 0)::BIGINT AS nominal_tonnes,
    count(*) - count(rated_tonnes) AS unrated_trips
FROM ${completed_trips} LEFT JOIN truck_roster ON equipment_id = truck_id
WHERE load_timestamp IS NOT NULL
GROUP BY ALL
