-- Waste trips per ore trip, by day and to date.
SELECT
    pit_location, trip_date,
    count(*) FILTER (material_type = 'ORE') AS ore_trips,
    count(*) FILTER (material_type = 'WASTE') AS waste_trips,
    (sum(ore_trips) OVER to_date)::BIGINT AS ore_to_date,
    (sum(waste_trips) OVER to_date)::BIGINT AS waste_to_date,
    waste_trips / nullif(ore_trips, 0) AS daily_ratio,
    waste_to_date / nullif(ore_to_date, 0) AS ratio_to_date
FROM ${completed_trips}
WHERE pit_location IS NOT NULL AND trip_date IS NOT NULL AND material_type IN ('ORE', 'WASTE')
GROUP BY pit_location, trip_date
WINDOW to_date AS (PARTITION BY pit_location ORDER BY trip_date)
