-- Each trip's newest weight against the rating of its newest truck.
WITH versions AS (
    SELECT
        trip_id,
        row_number() OVER (ORDER BY ingested_at, file_name, "row_number") AS age,
        upper(trim(fields ->> 'equipment_id', ' ')) AS truck_id,
        CASE WHEN json_type(fields, '$.payload_tonnes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(fields ->> 'payload_tonnes' AS DOUBLE) END AS tonnes
    FROM ${parsed_payloads}
    WHERE trip_id IS NOT NULL AND marker <> 'true'
), loads AS (
    SELECT
        last(truck_id ORDER BY age) AS truck_id,
        last(tonnes ORDER BY age) FILTER (tonnes > 0) AS tonnes
    FROM versions
    GROUP BY trip_id
), rated AS (
    SELECT
        *,
        truck_id IS NOT DISTINCT FROM 'HT-POOL-000000' AS is_shared,
        if(NOT is_shared AND rated_tonnes > 0, rated_tonnes, NULL) AS rating
    FROM loads LEFT JOIN truck_roster ON equipment_id = truck_id
    WHERE tonnes IS NOT NULL
)
SELECT
    truck_id,
    rated_tonnes,
    is_shared,
    count(*) AS weighed_loads,
    avg(tonnes) AS avg_tonnes,
    max(tonnes) AS max_tonnes,
    sum((100 * tonnes > 110 * rating)::INT)::BIGINT AS heavy_loads,
    sum((100 * tonnes > 120 * rating)::INT)::BIGINT AS overloads,
    10 * heavy_loads <= weighed_loads AND overloads = 0 AS complies
FROM rated
GROUP BY truck_id, rated_tonnes, is_shared
