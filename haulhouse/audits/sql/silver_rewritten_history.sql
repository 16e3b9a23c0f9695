-- Each day's affected trips, joined with all the keys that they had by then.
WITH changes AS MATERIALIZED ${bronze_haulage_trips},
affected AS (
    SELECT DISTINCT trip_id, ingested_at::DATE AS run_date FROM changes
), history_keys AS (
    SELECT trip_id, min(ingested_at)::DATE AS since
    FROM changes
    GROUP BY trip_id, current_status, event_timestamp
)
SELECT
    run_date,
    count(DISTINCT trip_id) AS affected_trips,
    count(DISTINCT trip_id) FILTER (since < run_date) AS reopened_trips,
    count(*) FILTER (since < run_date) AS history_rows_read,
    count(*) FILTER (since <= run_date) AS rows_written,
    min(since) FILTER (since < run_date) AS oldest_reopened
FROM affected JOIN history_keys USING (trip_id)
GROUP BY run_date
