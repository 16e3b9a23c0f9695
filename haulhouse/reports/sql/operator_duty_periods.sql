-- Each operator's trips, joined into duties wherever less than four hours lie between them.
WITH spans AS (
    SELECT
        operator_id,
        trip_id,
        coalesce(load_timestamp, dump_timestamp) AS began,
        if(minutes BETWEEN 1 AND 1440, dump_timestamp, began) AS ended
    FROM ${standardised_trips}
    WHERE operator_id IS NOT NULL AND began IS NOT NULL
), gaps AS (
    SELECT *, date_diff('minute', max(ended) OVER earlier, began) AS gap
    FROM spans
    WINDOW earlier AS (
        PARTITION BY operator_id ORDER BY began, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap >= 240) OVER (PARTITION BY operator_id ORDER BY began, trip_id) AS duty
    FROM gaps
)
SELECT
    operator_id,
    min(began) AS duty_start,
    max(ended) AS duty_end,
    count(*) AS trips,
    greatest(
        date_diff('minute', time_bucket(INTERVAL 12 HOUR, duty_start, INTERVAL 6 HOUR), duty_end)
            - 720,
        0
    ) AS overrun_minutes,
    first(gap ORDER BY began, trip_id) AS rest_minutes
FROM numbered
GROUP BY operator_id, duty
