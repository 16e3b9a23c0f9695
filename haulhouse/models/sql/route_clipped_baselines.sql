-- Each pass keeps the cycles within three deviations, for as long as that removes some.
WITH RECURSIVE remaining AS (
    SELECT
        pit_location, dump_location, minutes,
        count(*) OVER (PARTITION BY pit_location, dump_location) AS trips,
        0 AS passes
    FROM ${plausible_trips}
    UNION ALL
    SELECT pit_location, dump_location, minutes, trips, passes + 1
    FROM (
        SELECT
            *,
            abs(minutes - avg(minutes) OVER route) > 3 * stddev(minutes) OVER route + 1e-9 AS far
        FROM remaining
        WINDOW route AS (PARTITION BY pit_location, dump_location)
    )
    QUALIFY NOT far AND bool_or(far) OVER (PARTITION BY pit_location, dump_location)
)
SELECT DISTINCT ON (pit_location, dump_location)
    pit_location, dump_location, trips,
    count(*) AS kept_trips,
    passes AS rounds,
    avg(minutes) AS mean_minutes,
    stddev(minutes) AS stddev_minutes,
    max(minutes) AS max_kept_minutes
FROM remaining
GROUP BY pit_location, dump_location, trips, passes
ORDER BY passes DESC
