-- The four tables of all bronze rows against those without the deleted trips, by date.
WITH everything AS MATERIALIZED ${bronze_haulage_trips},
purged AS MATERIALIZED (SELECT trip_id FROM ${deleted_trips_in_silver} WHERE NOT restored),
earlier AS MATERIALIZED (
    WITH changes AS (SELECT * FROM everything) SELECT * FROM ${table_rows_of_changes}
), later AS MATERIALIZED (
    WITH changes AS (SELECT * FROM everything ANTI JOIN purged USING (trip_id))
    SELECT * FROM ${table_rows_of_changes}
)
SELECT
    table_name,
    trip_date,
    count(*) FILTER (remains) AS row_count,
    count(*) FILTER (NOT remains) - row_count AS rows_removed,
    count(gold_row) FILTER (gold_row NOT IN (SELECT gold_row FROM earlier WHERE gold_row NOTNULL))
        AS rows_changed,
    coalesce(sum(total_trips) FILTER (remains), count(DISTINCT trip_id) FILTER (remains))::BIGINT
        AS trips,
    (sum(minutes) FILTER (remains))::BIGINT AS cycle_minutes
FROM (SELECT *, false AS remains FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY table_name, trip_date
