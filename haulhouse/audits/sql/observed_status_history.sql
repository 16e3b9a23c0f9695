-- Periods run from one boundary of a trip's log to the next; deletes and new statuses are those.
WITH boundaries AS (
    SELECT *, "after".current_status AS current_status, row_number() OVER in_log AS n
    FROM ${trip_changes}
    WINDOW in_log AS (PARTITION BY trip_id ORDER BY log_position)
    QUALIFY op = 'd'
        OR lag(op, 1, 'd') OVER in_log = 'd'
        OR lag("after".current_status) OVER in_log IS DISTINCT FROM "after".current_status
), sizes AS (
    SELECT trip_id, count(*) AS size FROM ${trip_changes} GROUP BY trip_id
)
SELECT
    log_position AS start_position,
    trip_id,
    current_status,
    make_timestamp(ts_ms * 1000) AS valid_from,
    make_timestamp(lead(ts_ms) OVER in_log * 1000) AS valid_to,
    lead(ts_ms) OVER in_log - ts_ms AS duration_ms,
    coalesce(lead(n) OVER in_log, size + 1) - n AS records,
    lead(op, 1, '') OVER in_log = 'd' AS ended_by_delete
FROM boundaries JOIN sizes USING (trip_id)
WINDOW in_log AS (PARTITION BY trip_id ORDER BY log_position)
QUALIFY op <> 'd'
