-- The stretches between a truck's loads and dumps in which a trip is under way, cut to each day.
WITH trips AS MATERIALIZED ${plausible_trips},
steps AS (
    SELECT truck_id, unnest([load_timestamp, dump_timestamp]) AS since, unnest([1, -1]) AS step
    FROM trips
), busy AS (
    SELECT truck_id, since, lead(since) OVER in_time AS till
    FROM steps
    GROUP BY truck_id, since
    WINDOW in_time AS (PARTITION BY truck_id ORDER BY since)
    QUALIFY sum(sum(step)) OVER in_time > 0
), truck_days AS (
    SELECT
        equipment_id AS truck_id,
        unnest(range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-21', INTERVAL 1 DAY)) AS midnight
    FROM truck_roster
), measured AS (
    SELECT
        truck_id,
        midnight::DATE AS work_date,
        (SELECT count(*) FROM trips WHERE truck_id = d.truck_id AND trip_date = midnight) AS trips,
        (
            SELECT coalesce(sum(greatest(0, date_diff(
                'microsecond', greatest(since, midnight), least(till, midnight + INTERVAL 1 DAY)
            ))), 0) / 1e6
            FROM busy
            WHERE truck_id = d.truck_id
        ) AS busy_seconds
    FROM truck_days d
)
SELECT *, busy_seconds / 86400 AS utilisation FROM measured
