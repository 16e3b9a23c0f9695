-- The status history of the bronze rows in `changes`.
WITH newest AS (
    SELECT DISTINCT ON (trip_id, current_status, event_timestamp)
        * REPLACE (upper(trim(material_type, ' ')) AS material_type),
        coalesce(list_position(['LOADING', 'HAULING', 'DUMPING', 'IDLE'], current_status), 0) AS n
    FROM changes
    ORDER BY ingested_at DESC, source_file DESC, source_row_number DESC
)
SELECT
    md5(trip_id || '-' || current_status) AS surrogate_key,
    trip_id,
    current_status,
    n AS status_order,
    upper(trim(equipment_id, ' ')) AS truck_id,
    operator_id,
    upper(trim(source_location_id, ' ')) AS pit_location,
    upper(trim(destination_location_id, ' ')) AS dump_location,
    if(contains(dump_location, 'CRUSHER'), 'CRUSHER',
       if(contains(dump_location, 'STOCKPILE'), 'STOCKPILE', 'UNKNOWN')) AS dump_type,
    material_type,
    load_timestamp,
    dump_timestamp,
    load_timestamp::DATE AS trip_date,
    if(hour(load_timestamp) BETWEEN 6 AND 17, 'DAY', 'NIGHT') AS shift,
    event_timestamp AS valid_from,
    lead(event_timestamp) OVER (
        PARTITION BY trip_id ORDER BY n, event_timestamp, current_status NULLS LAST
    ) AS valid_to,
    valid_to IS NULL AS is_current,
    date_diff('minute', valid_from, valid_to) AS status_duration_minutes,
    if(n = 4, date_diff('minute', load_timestamp, dump_timestamp), NULL) AS cycle_time_minutes,
    coalesce(cycle_time_minutes > 120, false) AS is_anomalus_cycle_time,
    ingested_at
FROM newest
