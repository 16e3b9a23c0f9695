-- For every shift change, the greatest of each truck's rows up to then.
SELECT DISTINCT ON (shift_start, truck_id)
    shift_start, truck_id, trip_id, current_status, valid_from,
    date_diff('minute', valid_from, shift_start) AS age_minutes
FROM generate_series(
    TIMESTAMP '2025-04-01 06:00:00', TIMESTAMP '2025-04-27 18:00:00', INTERVAL 12 HOUR
) AS shifts (shift_start)
JOIN ${silver_haulage_trips} ON valid_from <= shift_start AND truck_id IS NOT NULL
ORDER BY valid_from DESC, trip_id DESC, status_order DESC, current_status DESC NULLS LAST
