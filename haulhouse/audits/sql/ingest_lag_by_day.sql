-- Minutes from each change's own time to its first load.
WITH lags AS (
    SELECT
        current_status,
        event_timestamp,
        min(ingested_at)::DATE AS ingest_date,
        date_diff('minute', event_timestamp, min(ingested_at)) AS minutes
    FROM ${bronze_haulage_trips}
    WHERE current_status IN ('LOADING', 'HAULING') AND load_timestamp IS NOT NULL
        OR current_status IN ('DUMPING', 'IDLE') AND dump_timestamp IS NOT NULL
    GROUP BY trip_id, current_status, event_timestamp
)
SELECT
    ingest_date,
    current_status,
    count(*) AS changes,
    list(minutes ORDER BY minutes)[(50 * count(*) + 99) // 100] AS p50_lag_minutes,
    list(minutes ORDER BY minutes)[(95 * count(*) + 99) // 100] AS p95_lag_minutes,
    max(minutes) AS max_lag_minutes,
    count(*) FILTER (event_timestamp::DATE < ingest_date) AS earlier_day_changes
FROM lags
GROUP BY ingest_date, current_status
