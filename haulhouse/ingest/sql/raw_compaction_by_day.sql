-- Per day, the records first loaded on it and their later copies.
SELECT
    ingested_at::DATE AS ingest_date,
    count(*) AS records,
    count(DISTINCT file_name) AS source_files,
    sum(strlen(raw_payload))::BIGINT AS payload_bytes,
    sum(loads - 1)::BIGINT AS copies_dropped
FROM (
    SELECT *, count(*) OVER (PARTITION BY file_name, "row_number") AS loads
    FROM raw_haulage_trips
    QUALIFY row_number() OVER (PARTITION BY file_name, "row_number" ORDER BY ingested_at) = 1
)
GROUP BY ALL
