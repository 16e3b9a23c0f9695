-- Trips by the date of their first IDLE record, with running totals.
WITH completions AS (
    SELECT DISTINCT ON (trip_id) arrived_at::DATE AS arrival_date, material_type
    FROM ${live_records}
    WHERE current_status = 'IDLE'
    ORDER BY record_offset, topic_partition
), daily AS (
    SELECT arrival_date, count(*) AS trips, count(*) FILTER (material_type = 'ORE') AS ore
    FROM completions
    GROUP BY ALL
)
SELECT
    arrival_date,
    trips,
    (sum(trips) OVER to_date)::BIGINT AS total_trips,
    (sum(ore) OVER to_date)::BIGINT AS total_ore_trips,
    (sum(trips - ore) OVER to_date)::BIGINT AS total_waste_trips
FROM daily
WINDOW to_date AS (ORDER BY arrival_date)
