-- The ten checks on silver.
WITH checked AS (
    SELECT COLUMNS(*)::TEXT FROM ${silver_haulage_trips}
), checks (check_name, column_name) AS (
    SELECT 'not_null', unnest([
        'surrogate_key', 'trip_id', 'current_status', 'truck_id', 'operator_id',
        'pit_location', 'dump_location'
    ])
    UNION ALL SELECT 'accepted_values', unnest(['current_status', 'material_type'])
    UNION ALL SELECT 'unique', 'surrogate_key'
)
SELECT * FROM ${results_of_checks}
