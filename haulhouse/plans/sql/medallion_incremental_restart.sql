-- The totals after each weekly run equal those of a rebuild from the rows that it saw.
WITH seen AS MATERIALIZED ${changes_by_weekly_run}
SELECT 1 AS run_no, *
FROM (WITH changes AS (FROM seen WHERE run_no <= 1) FROM ${merged_totals_of_changes})
UNION ALL
SELECT 2, * FROM (WITH changes AS (FROM seen WHERE run_no <= 2) FROM ${merged_totals_of_changes})
UNION ALL
SELECT 3, * FROM (WITH changes AS (FROM seen) FROM ${merged_totals_of_changes})
