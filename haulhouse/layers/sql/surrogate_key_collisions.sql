-- Surrogate keys that several silver rows hold.
SELECT
    surrogate_key, trip_id, current_status,
    count(*) AS row_count,
    min(valid_from) AS first_valid_from,
    max(valid_from) AS last_valid_from,
    count(*) FILTER (is_current) AS current_rows
FROM ${silver_haulage_trips}
WHERE surrogate_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
