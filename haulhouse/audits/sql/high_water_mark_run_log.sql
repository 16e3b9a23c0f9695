-- Each daily run worked out on its own.
WITH changes AS MATERIALIZED (
    SELECT
        ingested_at,
        ingested_at::DATE AS day,
        dense_rank() OVER (ORDER BY trip_id, current_status, event_timestamp) AS key_no
    FROM ${bronze_haulage_trips}
), runs AS (
    SELECT
        run_date,
        (SELECT max(ingested_at) FROM changes WHERE day < run_date) AS mark_before,
        (SELECT count(DISTINCT key_no) FROM changes WHERE day < run_date) AS keys_before,
        (SELECT count(DISTINCT key_no) FROM changes WHERE day = run_date) AS keys_merged,
        (SELECT count(DISTINCT key_no) FROM changes WHERE day <= run_date) AS table_rows
    FROM (SELECT DISTINCT ingested_at::DATE AS run_date FROM raw_haulage_trips)
)
SELECT
    run_date,
    mark_before,
    (
        SELECT count(*) FROM raw_haulage_trips
        WHERE ingested_at::DATE <= run_date AND coalesce(ingested_at > mark_before, true)
    ) AS raw_rows_read,
    (
        SELECT count(*) FROM changes
        WHERE day <= run_date AND coalesce(ingested_at > mark_before, true)
    ) AS bronze_rows,
    table_rows - keys_before AS keys_inserted,
    keys_merged - keys_inserted AS keys_updated,
    table_rows
FROM runs
