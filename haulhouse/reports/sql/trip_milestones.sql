-- One row per trip of the history.
SELECT
    trip_id,
    max(truck_id) FILTER (is_current) AS truck_id,
    max(current_status) FILTER (is_current) AS current_status,
    min(valid_from) FILTER (status_order = 1) AS loading_at,
    min(valid_from) FILTER (status_order = 2) AS hauling_at,
    min(valid_from) FILTER (status_order = 3) AS dumping_at,
    min(valid_from) FILTER (status_order = 4) AS idle_at,
    max(cycle_time_minutes) FILTER (is_current) AS cycle_time_minutes,
    count(*) AS history_rows,
    (loading_at IS NULL AND coalesce(hauling_at, dumping_at, idle_at) IS NOT NULL)::INT
        + (hauling_at IS NULL AND coalesce(dumping_at, idle_at) IS NOT NULL)::INT
        + (dumping_at IS NULL AND idle_at IS NOT NULL)::INT AS skipped_stages,
    (
        loading_at > least(hauling_at, dumping_at, idle_at)
        OR hauling_at > least(dumping_at, idle_at)
        OR dumping_at > idle_at
    ) IS NOT TRUE AS times_in_order
FROM ${silver_haulage_trips}
GROUP BY trip_id
