-- The five checks on bronze.
WITH checked AS (
    SELECT trip_id::TEXT AS trip_id, equipment_id, current_status, material_type
    FROM ${bronze_haulage_trips}
), checks (check_name, column_name) AS (
    SELECT 'not_null', unnest(['trip_id', 'equipment_id', 'current_status'])
    UNION ALL SELECT 'accepted_values', unnest(['current_status', 'material_type'])
)
SELECT * FROM ${results_of_checks}
