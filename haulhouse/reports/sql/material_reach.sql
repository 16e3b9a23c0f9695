-- Every path from a pit that visits no location twice, taking the earliest trip at each step.
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT *
    FROM ${completed_trips}
    WHERE pit_location IN (SELECT location_id FROM site_locations)
        AND dump_location IN (SELECT location_id FROM site_locations)
        AND load_timestamp >= '2025-03-17'
        AND dump_timestamp > load_timestamp
), paths (visited, arrival) AS (
    SELECT [location_id], TIMESTAMP '-infinity' FROM site_locations WHERE location_role = 'PIT'
    UNION ALL
    SELECT list_append(visited, dump_location), min(dump_timestamp)
    FROM paths JOIN legs ON pit_location = visited[-1] AND load_timestamp >= arrival
    WHERE NOT list_contains(visited, dump_location)
    GROUP BY ALL
)
SELECT
    visited[1] AS pit_location,
    visited[-1] AS reached_location,
    min(arrival) AS earliest_arrival,
    min(len(visited) - 1)::INT AS fewest_legs
FROM paths
WHERE len(visited) > 1
GROUP BY ALL
