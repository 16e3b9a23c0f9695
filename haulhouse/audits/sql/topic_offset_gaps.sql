-- Neighbouring offsets that differ by more than one.
SELECT
    topic_partition,
    record_offset + 1 AS first_missing,
    lead(record_offset) OVER ascending - 1 AS last_missing,
    last_missing - record_offset AS missing_records,
    arrived_at AS arrived_before,
    lead(arrived_at) OVER ascending AS arrived_after
FROM (SELECT DISTINCT topic_partition, record_offset, arrived_at FROM trip_topic_records)
WINDOW ascending AS (PARTITION BY topic_partition ORDER BY record_offset)
QUALIFY missing_records > 0
