-- Ten passes over the trips themselves, each fitting route bases and then truck factors.
WITH RECURSIVE fitted AS (
    SELECT truck_id, [pit_location, dump_location] AS route, minutes, 1::DOUBLE AS factor, 0 AS pass
    FROM ${plausible_trips}
    WHERE truck_id IS NOT NULL AND pit_location IS NOT NULL AND dump_location IS NOT NULL
    UNION ALL
    SELECT truck_id, route, minutes, sum(minutes) OVER truck / sum(base) OVER truck, pass + 1
    FROM (
        SELECT *, sum(minutes) OVER same_route / sum(factor) OVER same_route AS base
        FROM fitted
        WHERE pass < 10
        WINDOW same_route AS (PARTITION BY route)
    )
    WINDOW truck AS (PARTITION BY truck_id)
)
SELECT
    truck_id,
    count(*) AS trips,
    count(DISTINCT route) AS routes,
    avg(minutes) AS avg_cycle_minutes,
    min(factor) AS pace_factor
FROM fitted
WHERE pass = 10
GROUP BY truck_id
