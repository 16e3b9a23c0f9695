-- Each day's five best ranks.
SELECT
    trip_date, truck_id,
    count(*) AS trips,
    count(*) FILTER (material_type = 'ORE') AS ore_trips,
    rank() OVER (same_day ORDER BY count(*) DESC) AS truck_rank,
    100 * count(*) / sum(count(*)) OVER same_day AS pct_of_daily_trips
FROM ${completed_trips}
WHERE truck_id IS NOT NULL AND trip_date IS NOT NULL
GROUP BY trip_date, truck_id
WINDOW same_day AS (PARTITION BY trip_date)
QUALIFY truck_rank <= 5
