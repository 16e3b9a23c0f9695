-- The full history, with the last run that brought each trip a row.
SELECT *
FROM ${silver_haulage_trips}
JOIN (SELECT trip_id, max(run_no) AS last_run FROM ${changes_by_weekly_run} GROUP BY ALL)
    USING (trip_id)
