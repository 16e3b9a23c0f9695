-- For every hour and working stage, the history rows that hold then.
WITH instants AS (
    SELECT at_time, unnest(['LOADING', 'HAULING', 'DUMPING']) AS stage
    FROM range(TIMESTAMP '2025-03-31', TIMESTAMP '2025-04-28', INTERVAL 1 HOUR) AS clock (at_time)
)
SELECT
    at_time,
    stage AS current_status,
    count(trip_id) AS active_rows,
    count(trip_id) FILTER (valid_to IS NULL) AS unfinished_rows,
    count(DISTINCT truck_id) AS trucks
FROM instants
LEFT JOIN ${silver_haulage_trips} s
    ON s.current_status = stage
    AND valid_from <= at_time
    AND coalesce(valid_to, 'infinity') > at_time
GROUP BY at_time, stage
