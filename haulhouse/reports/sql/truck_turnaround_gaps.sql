-- Each completed trip against its truck's earlier ones.
SELECT
    trip_id, truck_id, load_timestamp,
    last(trip_id) OVER earlier AS previous_trip_id,
    date_diff('minute', last(dump_timestamp) OVER earlier, load_timestamp) AS gap_minutes,
    coalesce(load_timestamp < max(dump_timestamp) OVER earlier, false) AS overlaps_earlier
FROM ${completed_trips}
WHERE truck_id IS NOT NULL AND minutes IS NOT NULL
WINDOW earlier AS (
    PARTITION BY truck_id ORDER BY load_timestamp, trip_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
