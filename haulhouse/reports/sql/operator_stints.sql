-- A stint's trips keep a constant difference between their places with the truck and the operator.
WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY truck_id ORDER BY load_timestamp, trip_id) AS n,
        row_number() OVER (PARTITION BY truck_id, operator_id ORDER BY load_timestamp, trip_id) AS m
    FROM ${standardised_trips}
    WHERE truck_id IS NOT NULL AND load_timestamp IS NOT NULL
)
SELECT
    truck_id,
    row_number() OVER in_turn AS stint_no,
    operator_id,
    arg_min(trip_id, n) AS first_trip_id,
    min(load_timestamp) AS valid_from,
    max(load_timestamp) AS last_load,
    lead(min(load_timestamp)) OVER in_turn AS valid_to,
    count(*) AS trips
FROM placed
GROUP BY truck_id, operator_id, n - m
WINDOW in_turn AS (PARTITION BY truck_id ORDER BY min(n))
