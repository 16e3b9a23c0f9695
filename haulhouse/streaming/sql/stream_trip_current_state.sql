-- Live records after which their trip has no other record.
SELECT DISTINCT
    * EXCLUDE (record_offset, topic_partition, arrived_at, __deleted, truck_id),
    record_offset,
    arrived_at
FROM ${live_records} r
WHERE NOT EXISTS (
    SELECT 1
    FROM trip_topic_records later
    WHERE later.trip_id = r.trip_id
        AND (later.record_offset, later.topic_partition) > (r.record_offset, r.topic_partition)
)
