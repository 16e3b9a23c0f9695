-- The totals of all four tables once the bronze rows in `changes` have been merged.
SELECT * FROM ${table_totals_of_changes}
UNION ALL
SELECT 'bronze_haulage_trips', count(*), count(DISTINCT trip_id), NULL
FROM (SELECT DISTINCT trip_id, current_status, event_timestamp FROM changes)
