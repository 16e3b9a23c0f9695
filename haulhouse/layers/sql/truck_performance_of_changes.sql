-- The gold truck table of the bronze rows in `changes`. Rounding is done in whole hundredths.
WITH figures AS (
    SELECT
        trip_date, truck_id, operator_id, shift, material_type,
        count(DISTINCT trip_id) AS total_trips,
        count(DISTINCT trip_id) FILTER (material_type = 'ORE') AS ore_trips,
        count(DISTINCT trip_id) FILTER (material_type = 'WASTE') AS waste_trips,
        count(DISTINCT trip_id) FILTER (dump_type = 'CRUSHER') AS crusher_trips,
        count(DISTINCT trip_id) FILTER (dump_type = 'STOCKPILE') AS stockpile_trips,
        round(100 * sum(minutes) / count(minutes)) / 100 AS avg_cycle_time_minutes,
        min(minutes) AS min_cycle_time_minutes,
        max(minutes) AS max_cycle_time_minutes,
        round(100 * stddev_samp(minutes) + 1e-9) / 100 AS stddev_cycle_time_minutes,
        date_diff('hour', min(load_timestamp), max(dump_timestamp)) AS span,
        round(100 * total_trips / nullif(span, 0))::BIGINT / 100 AS trips_per_hour,
        sum(minutes)::BIGINT AS total_cycle_time_minutes,
        count(*) FILTER (minutes > 120) AS total_anomalus_cycle_time
    FROM (SELECT *, cycle_time_minutes AS minutes FROM ${history_of_changes} WHERE status_order = 4)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    * EXCLUDE (span),
    rank() OVER busiest_first AS daily_truck_rank,
    round(
        sum(round(100 * avg_cycle_time_minutes)) OVER last_seven
            / count(avg_cycle_time_minutes) OVER last_seven
    ) / 100 AS rolling_7d_truck_avg_minutes
FROM figures
WINDOW
    busiest_first AS (PARTITION BY trip_date ORDER BY total_trips DESC),
    last_seven AS (
        PARTITION BY truck_id
        ORDER BY trip_date NULLS LAST, operator_id NULLS LAST, shift, material_type NULLS LAST
        ROWS 6 PRECEDING
    )
