-- Cycles of over 120 minutes against the median of their route.
SELECT
    trip_id, pit_location, dump_location,
    minutes AS cycle_time_minutes,
    count(*) OVER route AS route_trips,
    median(minutes) OVER route AS route_median_minutes,
    minutes - route_median_minutes AS excess_minutes
FROM ${completed_trips}
WHERE minutes IS NOT NULL
WINDOW route AS (PARTITION BY pit_location, dump_location)
QUALIFY minutes > 120
