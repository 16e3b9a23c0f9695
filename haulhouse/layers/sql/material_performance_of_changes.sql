-- The gold material table of the bronze rows in `changes`. Rounding is done in whole hundredths.
SELECT
    trip_date, pit_location, dump_location, dump_type, material_type,
    count(DISTINCT trip_id) AS total_trips,
    count(DISTINCT truck_id) AS unique_trucks,
    count(DISTINCT operator_id) AS unique_operators,
    round(100 * sum(minutes) / count(minutes)) / 100 AS avg_cycle_time_minutes,
    sum(minutes)::BIGINT AS total_haulage_minutes,
    count(DISTINCT trip_id) FILTER (shift = 'DAY') AS day_shift_trips,
    count(DISTINCT trip_id) FILTER (shift = 'NIGHT') AS night_shift_trips,
    round(10000 * total_trips / sum(total_trips) OVER same_day) / 100 AS pct_of_daily_trips
FROM (SELECT *, cycle_time_minutes AS minutes FROM ${history_of_changes} WHERE status_order = 4)
GROUP BY 1, 2, 3, 4, 5
WINDOW same_day AS (PARTITION BY trip_date)
