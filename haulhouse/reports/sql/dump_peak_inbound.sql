-- At each load, the trips then inbound to the same dump.
WITH trips AS MATERIALIZED ${plausible_trips},
counted AS (
    SELECT t.trip_id, t.dump_location, t.trip_date, t.load_timestamp, count(*) AS inbound
    FROM trips t
    JOIN trips other
        ON other.dump_location = t.dump_location
        AND other.load_timestamp <= t.load_timestamp
        AND t.load_timestamp < other.dump_timestamp
    GROUP BY ALL
)
SELECT
    dump_location, trip_date,
    count(*) AS trips,
    max(inbound) AS peak_inbound,
    first(load_timestamp ORDER BY inbound DESC, load_timestamp) AS peak_at
FROM counted
GROUP BY ALL
