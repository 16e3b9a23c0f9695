-- Totals and check counts of the four tables after a full rebuild.
WITH changes AS MATERIALIZED ${bronze_haulage_trips},
totals AS (
    SELECT * FROM ${table_totals_of_changes}
    UNION ALL
    SELECT 'bronze_haulage_trips', count(*), count(DISTINCT trip_id), NULL FROM changes
), verdicts AS (
    SELECT 'bronze_haulage_trips' AS table_name, passed FROM ${bronze_quality_checks}
    UNION ALL
    SELECT 'silver_haulage_trips', passed FROM ${silver_quality_checks}
)
SELECT
    table_name,
    upper(split_part(table_name, '_', 1)) AS layer,
    row_count, trips, cycle_minutes,
    count(passed)::INT AS checks_run,
    (count(*) FILTER (NOT passed))::INT AS checks_failed
FROM totals LEFT JOIN verdicts USING (table_name)
GROUP BY ALL
