-- When each trip's loading and dumping first arrived.
SELECT
    trip_id,
    min(arrived_at) FILTER (current_status = 'LOADING') AS load_seen_at,
    min(arrived_at) FILTER (current_status = 'DUMPING') AS dump_seen_at,
    (epoch_us(dump_seen_at) - epoch_us(load_seen_at)) / 1e6 AS transit_seconds,
    if(load_seen_at IS NULL, 'no_load', if(dump_seen_at IS NULL, 'no_dump', 'matched')) AS outcome
FROM ${live_records}
WHERE current_status IN ('LOADING', 'DUMPING')
GROUP BY trip_id
