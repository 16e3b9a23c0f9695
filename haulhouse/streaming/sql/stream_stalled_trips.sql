-- Unfinished live records followed by over two hours of silence.
SELECT
    topic_partition, record_offset, trip_id, current_status,
    arrived_at AS silent_since,
    lead(arrived_at) OVER (
        PARTITION BY trip_id ORDER BY arrived_at, record_offset, topic_partition
    ) AS resumed_at
FROM (SELECT DISTINCT * FROM trip_topic_records)
QUALIFY __deleted <> 'true'
    AND current_status IS DISTINCT FROM 'IDLE'
    AND coalesce(resumed_at, max(arrived_at) OVER ()) > arrived_at + INTERVAL 2 HOUR
