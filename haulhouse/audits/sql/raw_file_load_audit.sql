-- Each landing file's origin and loads.
WITH named AS (
    SELECT
        *,
        regexp_extract(
            file_name,
            '^[^/]+/(\d{4}/\d\d/\d\d/\d\d)/(\d+)-(\d+)\.avro$',
            ['clock', 'part', 'start']
        ) AS parts,
        try_strptime(parts['clock'], '%Y/%m/%d/%H') AS clock,
        try_cast(parts['part'] AS BIGINT) AS part,
        try_cast(parts['start'] AS BIGINT) AS start,
        clock IS NOT NULL AND part IS NOT NULL AND start IS NOT NULL AS regular
    FROM raw_haulage_trips
)
SELECT
    file_name,
    min(clock) FILTER (regular) AS landing_hour,
    min(part) FILTER (regular) AS topic_partition,
    min(start) FILTER (regular) AS start_offset,
    count(*) AS raw_rows,
    count(DISTINCT "row_number") AS records,
    count(DISTINCT ingested_at) AS loads,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    date_diff('minute', landing_hour, first_ingested_at) AS delay_minutes
FROM named
GROUP BY file_name
