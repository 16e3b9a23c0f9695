-- Completed trips totalled at five depths.
SELECT
    (4 - bit_count(grouping(mine_area, pit_location, dump_type, material_type)))::INT AS depth,
    mine_area, pit_location, dump_type, material_type,
    count(*) AS trips,
    count(DISTINCT truck_id) AS trucks,
    count(DISTINCT operator_id) AS operators,
    sum(minutes)::BIGINT AS haulage_minutes
FROM ${completed_trips} LEFT JOIN site_locations ON location_id = pit_location
GROUP BY ROLLUP (mine_area, pit_location, dump_type, material_type)
HAVING count(*) > 0
