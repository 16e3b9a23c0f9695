-- Trips by the hour and place of their last reported dump.
WITH deliveries AS (
    SELECT DISTINCT ON (trip_id) *
    FROM ${live_records}
    WHERE current_status IN ('DUMPING', 'IDLE') AND dump_timestamp IS NOT NULL
    ORDER BY record_offset DESC, topic_partition DESC
)
SELECT
    date_trunc('hour', dump_timestamp) AS dump_hour,
    upper(trim(destination_location_id, ' ')) AS dump_location,
    count(*) AS loads,
    count(*) FILTER (upper(trim(material_type, ' ')) = 'ORE') AS ore_loads,
    coalesce(sum(rated_tonnes), 0)::BIGINT AS nominal_tonnes
FROM deliveries LEFT JOIN truck_roster ON truck_roster.equipment_id = truck_id
GROUP BY ALL
