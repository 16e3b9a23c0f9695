-- Percentiles picked from each group's sorted cycles.
SELECT
    pit_location, dump_location, shift,
    count(*) AS trips,
    list(minutes ORDER BY minutes)[(10 * count(*) + 99) // 100] AS p10_minutes,
    list(minutes ORDER BY minutes)[(50 * count(*) + 99) // 100] AS p50_minutes,
    list(minutes ORDER BY minutes)[(90 * count(*) + 99) // 100] AS p90_minutes,
    list(minutes ORDER BY minutes)[(99 * count(*) + 99) // 100] AS p99_minutes,
    count(*) FILTER (minutes > 120) / count(*) AS long_share
FROM ${completed_trips}
WHERE minutes IS NOT NULL
GROUP BY pit_location, dump_location, shift
