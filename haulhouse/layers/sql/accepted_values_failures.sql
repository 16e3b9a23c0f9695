-- Unknown statuses and materials in each layer.
WITH layers AS (
    SELECT 'BRONZE' AS layer, trip_id, ingested_at, current_status, material_type
    FROM ${bronze_haulage_trips}
    UNION ALL
    SELECT 'SILVER', trip_id, ingested_at, current_status, material_type
    FROM ${silver_haulage_trips}
)
SELECT
    layer, column_name, bad_value,
    count(*) AS row_count,
    count(DISTINCT trip_id) AS trips,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM layers UNPIVOT (bad_value FOR column_name IN (current_status, material_type))
WHERE if(
    column_name = 'material_type',
    bad_value NOT IN ('ORE', 'WASTE'),
    bad_value NOT IN ('LOADING', 'HAULING', 'DUMPING', 'IDLE')
)
GROUP BY ALL
