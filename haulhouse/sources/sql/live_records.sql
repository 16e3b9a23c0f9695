-- Topic records that carry a row state, with their times as timestamps.
SELECT
    * REPLACE (
        make_timestamp(load_timestamp) AS load_timestamp,
        make_timestamp(dump_timestamp) AS dump_timestamp
    ),
    upper(trim(equipment_id, ' ')) AS truck_id
FROM trip_topic_records
WHERE __deleted <> 'true'
