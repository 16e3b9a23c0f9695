-- Unfinished current rows more than two hours older than the latest load.
WITH history AS MATERIALIZED (
    SELECT *, date_diff('minute', valid_from, max(ingested_at) OVER ()) AS open_minutes
    FROM ${silver_haulage_trips}
)
SELECT
    trip_id, truck_id, current_status, valid_from, open_minutes,
    (
        SELECT min(other.load_timestamp)
        FROM history other
        WHERE other.truck_id = s.truck_id
            AND other.trip_id <> s.trip_id
            AND other.load_timestamp > s.valid_from
    ) AS next_load
FROM history s
WHERE is_current AND current_status IS DISTINCT FROM 'IDLE' AND open_minutes > 120
