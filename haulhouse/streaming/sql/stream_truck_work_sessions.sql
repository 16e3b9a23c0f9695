-- Each truck's distinct loads, split wherever over two hours pass.
WITH marked AS (
    SELECT
        *,
        load_timestamp > lag(load_timestamp) OVER (
            PARTITION BY truck_id ORDER BY load_timestamp
        ) + INTERVAL 2 HOUR AS after_pause
    FROM (SELECT DISTINCT trip_id, truck_id, load_timestamp FROM ${live_records})
    WHERE truck_id IS NOT NULL AND load_timestamp IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY truck_id ORDER BY load_timestamp) AS n
    FROM marked
)
SELECT
    truck_id, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load, count(*) AS loads
FROM numbered
GROUP BY truck_id, n
