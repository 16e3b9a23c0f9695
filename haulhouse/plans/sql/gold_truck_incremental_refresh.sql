-- The difference between two full builds of the truck table.
WITH seen AS MATERIALIZED ${bronze_haulage_trips},
earlier AS (
    WITH changes AS (FROM seen WHERE ingested_at <= TIMESTAMP '2025-04-25')
    SELECT * FROM ${truck_performance_of_changes}
), later AS (
    WITH changes AS (FROM seen) SELECT * FROM ${truck_performance_of_changes}
), differing AS (
    SELECT *, true AS is_new FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, false FROM (FROM earlier EXCEPT FROM later)
)
SELECT
    trip_date, truck_id, operator_id, shift, material_type,
    if(count(*) = 2, 'update', if(bool_or(is_new), 'insert', 'delete')) AS change_type,
    max(total_trips) FILTER (is_new) AS total_trips,
    max(avg_cycle_time_minutes) FILTER (is_new) AS avg_cycle_time_minutes,
    max(daily_truck_rank) FILTER (is_new) AS daily_truck_rank,
    max(rolling_7d_truck_avg_minutes) FILTER (is_new) AS rolling_7d_truck_avg_minutes
FROM differing
GROUP BY ALL
