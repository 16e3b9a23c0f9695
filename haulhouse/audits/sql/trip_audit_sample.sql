-- The ten least surrogate keys of each day and shift.
SELECT
    trip_id, trip_date, shift,
    md5(trip_id || '-IDLE') AS surrogate_key,
    (row_number() OVER (stratum ORDER BY surrogate_key, trip_id))::INT AS draw_no,
    count(*) OVER stratum AS stratum_trips,
    stratum_trips / least(stratum_trips, 10) AS weight
FROM ${completed_trips}
WINDOW stratum AS (PARTITION BY trip_date, shift)
QUALIFY draw_no <= 10
