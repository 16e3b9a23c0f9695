-- What each hourly folder holds for each topic partition.
SELECT
    strftime(arrived_at, 'minecdc.dispatch.haulage_trips/%Y/%m/%d/%H') AS folder,
    topic_partition,
    count(*) AS records,
    count(*) - count(__deleted) AS tombstones,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset
FROM trip_topic_records
GROUP BY ALL
