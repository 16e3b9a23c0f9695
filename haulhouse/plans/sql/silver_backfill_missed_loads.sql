-- The full history of the trips with a missed row, marking keys that only missed rows have.
WITH history_keys AS (
    SELECT
        trip_id, current_status, event_timestamp,
        bool_and(missed) AS was_missing,
        bool_or(bool_or(missed)) OVER (PARTITION BY trip_id) AS repaired
    FROM (
        SELECT *, ingested_at >= '2025-04-08' AND ingested_at < '2025-04-10' AS missed
        FROM ${bronze_haulage_trips}
    )
    GROUP BY trip_id, current_status, event_timestamp
)
SELECT s.*, k.was_missing
FROM ${silver_haulage_trips} s
JOIN history_keys k
    ON k.trip_id = s.trip_id
    AND k.current_status IS NOT DISTINCT FROM s.current_status
    AND k.event_timestamp = s.valid_from
WHERE k.repaired
