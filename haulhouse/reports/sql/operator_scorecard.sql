-- Each operator's cycles against the means of their routes.
SELECT
    operator_id,
    count(*) AS trips,
    count(DISTINCT truck_id) AS trucks,
    count(DISTINCT trip_date) AS work_days,
    count(*) FILTER (minutes > 120) AS long_cycles,
    avg(minutes) AS avg_cycle_minutes,
    sum(minutes) / sum(route_mean) AS pace_index
FROM (
    SELECT *, avg(minutes) OVER (PARTITION BY pit_location, dump_location) AS route_mean
    FROM ${plausible_trips}
)
WHERE operator_id IS NOT NULL
GROUP BY operator_id
