-- All but the first of the trips with one truck, operator and load time.
SELECT
    trip_id,
    min(trip_id) OVER same AS kept_trip_id,
    truck_id, operator_id, load_timestamp,
    count(*) OVER same AS group_size,
    coalesce(
        current_status = 'IDLE' AND first(current_status) OVER (same ORDER BY trip_id) = 'IDLE',
        false
    ) AS both_completed
FROM ${standardised_trips}
WHERE truck_id IS NOT NULL AND operator_id IS NOT NULL AND load_timestamp IS NOT NULL
WINDOW same AS (PARTITION BY truck_id, operator_id, load_timestamp)
QUALIFY trip_id <> kept_trip_id
