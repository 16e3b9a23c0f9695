-- Every row of the four tables that the bronze rows in `changes` give; gold rows also as text.
SELECT
    'bronze_haulage_trips' AS table_name, load_timestamp::DATE AS trip_date, trip_id,
    NULL::BIGINT AS total_trips, NULL::BIGINT AS minutes, NULL::TEXT AS gold_row
FROM changes
UNION ALL
SELECT 'silver_haulage_trips', trip_date, trip_id, NULL, cycle_time_minutes, NULL
FROM ${history_of_changes}
UNION ALL
SELECT
    'gold_truck_performance', trip_date, NULL,
    total_trips, total_cycle_time_minutes, to_json(gold)
FROM ${truck_performance_of_changes} gold
UNION ALL
SELECT
    'gold_material_performance', trip_date, NULL,
    total_trips, total_haulage_minutes, to_json(gold)
FROM ${material_performance_of_changes} gold
