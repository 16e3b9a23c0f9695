-- Durations per day, shift and status.
SELECT
    trip_date, shift, current_status,
    count(*) AS periods,
    count(*) FILTER (minutes IS NULL) AS open_periods,
    count(*) FILTER (minutes < 0) AS negative_periods,
    (sum(minutes) FILTER (minutes >= 0))::BIGINT AS total_minutes,
    avg(minutes) FILTER (minutes >= 0) AS avg_minutes,
    median(minutes) FILTER (minutes >= 0) AS median_minutes,
    max(minutes) FILTER (minutes >= 0) AS max_minutes
FROM (SELECT *, status_duration_minutes AS minutes FROM ${silver_haulage_trips})
GROUP BY ALL
