-- The newest version of each change, with the first and last run that brought one.
SELECT DISTINCT ON (trip_id, current_status, event_timestamp)
    * EXCLUDE (run_no),
    min(run_no) OVER (PARTITION BY trip_id, current_status, event_timestamp) AS first_run,
    run_no AS last_run
FROM ${changes_by_weekly_run}
ORDER BY ingested_at DESC, source_file DESC, source_row_number DESC
