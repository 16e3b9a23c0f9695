-- Neighbouring live records of each trip.
WITH steps AS (
    SELECT trip_id, lag(current_status) OVER on_topic AS from_status, current_status AS to_status
    FROM (SELECT DISTINCT * FROM ${live_records})
    WINDOW on_topic AS (PARTITION BY trip_id ORDER BY record_offset, topic_partition)
    QUALIFY row_number() OVER on_topic > 1
)
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    count(DISTINCT trip_id) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    CASE WHEN from_status IS NOT DISTINCT FROM to_status THEN 'repeat'
         WHEN from_status || '>' || to_status
             IN ('LOADING>HAULING', 'HAULING>DUMPING', 'DUMPING>IDLE') THEN 'expected'
         ELSE 'irregular' END AS kind
FROM steps
GROUP BY from_status, to_status
