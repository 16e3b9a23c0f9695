-- Files of up to 100 records per topic partition and five-minute period.
WITH records AS (
    SELECT DISTINCT
        topic_partition, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS period_start, record_offset
    FROM trip_topic_records
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY topic_partition, period_start ORDER BY record_offset) AS n
    FROM records
)
SELECT
    strftime(period_start, 'minecdc.dispatch.haulage_trips/%Y/%m/%d/%H/')
        || printf('%d-%020d.avro', topic_partition, min(record_offset)) AS file_name,
    topic_partition,
    period_start,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    count(*) AS records,
    if(count(*) = 100, 'size', 'time') AS closed_by
FROM numbered
GROUP BY topic_partition, period_start, (n - 1) // 100
