-- The distinct completed cycles of over 120 minutes.
SELECT DISTINCT
    trip_id, truck_id, load_timestamp, dump_timestamp,
    date_diff('minute', load_timestamp, dump_timestamp) AS cycle_time_minutes
FROM ${live_records}
WHERE current_status = 'IDLE' AND cycle_time_minutes > 120
