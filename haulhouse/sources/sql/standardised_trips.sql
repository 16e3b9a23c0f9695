-- Every exported trip with cleaned codes, dump type, date, shift and cycle time.
SELECT
    trip_id,
    upper(trim(equipment_id, ' ')) AS truck_id,
    operator_id,
    upper(trim(source_location_id, ' ')) AS pit_location,
    upper(trim(destination_location_id, ' ')) AS dump_location,
    CASE WHEN destination_location_id ILIKE '%crusher%' THEN 'CRUSHER'
         WHEN destination_location_id ILIKE '%stockpile%' THEN 'STOCKPILE'
         ELSE 'UNKNOWN' END AS dump_type,
    upper(trim(material_type, ' ')) AS material_type,
    current_status,
    load_timestamp,
    dump_timestamp,
    load_timestamp::DATE AS trip_date,
    if(hour(load_timestamp) BETWEEN 6 AND 17, 'DAY', 'NIGHT') AS shift,
    date_diff('minute', load_timestamp, dump_timestamp) AS minutes
FROM haulage_trips
