-- Each date's history rebuilt as of its publication, against the history as it is now.
WITH changes AS MATERIALIZED (
    SELECT * FROM ${bronze_haulage_trips} WHERE current_status = 'IDLE'
), editions AS (
    SELECT
        trip_date,
        unnest([true, false]) AS is_old,
        unnest([trip_date + INTERVAL 30 HOUR, TIMESTAMP 'infinity']) AS as_of
    FROM (SELECT DISTINCT load_timestamp::DATE AS trip_date FROM changes)
), histories AS (
    SELECT DISTINCT ON (trip_date, is_old, trip_id, event_timestamp)
        *, date_diff('minute', load_timestamp, dump_timestamp) AS minutes
    FROM editions JOIN changes ON ingested_at <= as_of
    ORDER BY ingested_at DESC, source_file DESC, source_row_number DESC
), flows AS (
    SELECT
        trip_date,
        upper(trim(source_location_id, ' ')) AS pit_location,
        upper(trim(destination_location_id, ' ')) AS dump_location,
        upper(trim(material_type, ' ')) AS material_type,
        count(DISTINCT trip_id) FILTER (is_old) AS old_trips,
        count(DISTINCT trip_id) FILTER (NOT is_old) AS new_trips,
        (sum(minutes) FILTER (is_old))::BIGINT AS old_minutes,
        (sum(minutes) FILTER (NOT is_old))::BIGINT AS new_minutes
    FROM histories
    WHERE load_timestamp::DATE = trip_date
    GROUP BY 1, 2, 3, 4
)
SELECT
    trip_date, pit_location, dump_location,
    if(contains(dump_location, 'CRUSHER'), 'CRUSHER',
       if(contains(dump_location, 'STOCKPILE'), 'STOCKPILE', 'UNKNOWN')) AS dump_type,
    material_type,
    if(old_trips = 0, 'added', if(new_trips = 0, 'removed', 'changed')) AS change_type,
    old_trips, new_trips, old_minutes, new_minutes
FROM flows
WHERE old_trips <> new_trips OR old_minutes IS DISTINCT FROM new_minutes
