-- Every record counted in the four one-hour periods that hold it.
WITH flagged AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, arrived_at)
            - to_minutes(unnest([0, 15, 30, 45])) AS period_start,
        __deleted,
        __deleted <> 'true' AS live,
        live AND equipment_id IS NULL AS no_equipment,
        live AND current_status IS NULL AS no_status,
        live AND current_status NOT IN ('LOADING', 'HAULING', 'DUMPING', 'IDLE') AS odd_status,
        live AND material_type NOT IN ('ORE', 'WASTE') AS odd_material
    FROM trip_topic_records
)
SELECT
    period_start,
    count(*) AS records,
    count(*) FILTER (__deleted = 'true') AS deletes,
    count(*) FILTER (__deleted IS NULL) AS tombstones,
    count(*) FILTER (no_equipment) AS null_equipment,
    count(*) FILTER (no_status) AS null_status,
    count(*) FILTER (odd_status) AS bad_status,
    count(*) FILTER (odd_material) AS bad_material,
    count(*) FILTER (no_equipment OR no_status OR odd_status OR odd_material)
        / nullif(count(*) FILTER (live), 0) AS failing_share
FROM flagged
GROUP BY period_start
