-- The duties begun within ten hours of the one before, in a later shift than that one began.
SELECT * EXCLUDE (shift_start)
FROM (
    SELECT *, time_bucket(INTERVAL 12 HOUR, duty_start, INTERVAL 6 HOUR) AS shift_start
    FROM ${operator_duty_periods}
)
QUALIFY rest_minutes < 600
    AND shift_start > lag(shift_start) OVER (PARTITION BY operator_id ORDER BY duty_start)
