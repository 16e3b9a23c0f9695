-- The totals of the silver and gold tables that the bronze rows in `changes` give.
SELECT
    'silver_haulage_trips' AS table_name,
    count(*) AS row_count,
    count(DISTINCT trip_id) AS trips,
    sum(cycle_time_minutes)::BIGINT AS cycle_minutes
FROM ${history_of_changes}
UNION ALL
SELECT
    'gold_truck_performance', count(*),
    coalesce(sum(total_trips), 0)::BIGINT, sum(total_cycle_time_minutes)::BIGINT
FROM ${truck_performance_of_changes}
UNION ALL
SELECT
    'gold_material_performance', count(*),
    coalesce(sum(total_trips), 0)::BIGINT, sum(total_haulage_minutes)::BIGINT
FROM ${material_performance_of_changes}
