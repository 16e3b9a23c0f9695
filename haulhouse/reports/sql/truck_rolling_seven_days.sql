-- Each working day of a truck, joined with its trips of the seven days to then.
WITH dated AS (
    SELECT * FROM ${completed_trips} WHERE truck_id IS NOT NULL AND trip_date IS NOT NULL
)
SELECT
    d.truck_id,
    d.trip_date,
    count(*) FILTER (t.trip_date = d.trip_date) AS trips,
    count(*) AS trips_7d,
    count(DISTINCT t.trip_date) AS active_days_7d,
    count(*) FILTER (minutes > 120) AS long_cycles_7d,
    avg(minutes) AS avg_cycle_7d
FROM (SELECT DISTINCT truck_id, trip_date FROM dated) d
JOIN dated t ON t.truck_id = d.truck_id AND t.trip_date BETWEEN d.trip_date - 6 AND d.trip_date
GROUP BY d.truck_id, d.trip_date
