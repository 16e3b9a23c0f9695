-- Dumps onto and loads from each stockpile, by day, on top of its surveyed stock.
WITH hauls AS (
    SELECT * FROM ${standardised_trips} LEFT JOIN truck_roster ON equipment_id = truck_id
), moved AS (
    SELECT dump_location AS stockpile, dump_timestamp::DATE AS stock_date, 1 AS way, rated_tonnes
    FROM hauls
    WHERE dump_timestamp IS NOT NULL OR current_status IN ('DUMPING', 'IDLE')
    UNION ALL
    SELECT pit_location, trip_date, -1, rated_tonnes FROM hauls
), movements AS (
    SELECT * FROM moved
    UNION ALL
    SELECT location_id, NULL, 0, 0
    FROM (SELECT location_id FROM site_locations UNION SELECT location_id FROM stockpile_openings)
    ANTI JOIN moved ON stockpile = location_id
)
SELECT
    stockpile,
    stock_date,
    count(*) FILTER (way = 1) AS loads_in,
    count(*) FILTER (way = -1) AS loads_out,
    count(*) FILTER (rated_tonnes IS NULL) AS unrated_loads,
    coalesce(sum(rated_tonnes) FILTER (way = 1), 0)::BIGINT AS tonnes_in,
    coalesce(sum(rated_tonnes) FILTER (way = -1), 0)::BIGINT AS tonnes_out,
    stockpile IN (SELECT location_id FROM site_locations) AS is_listed,
    opening_tonnes,
    coalesce(sum(sum(way * rated_tonnes)) OVER to_date, 0)::BIGINT AS net_tonnes,
    opening_tonnes + net_tonnes AS balance_tonnes
FROM movements LEFT JOIN stockpile_openings ON location_id = stockpile
WHERE stockpile LIKE '%STOCKPILE%'
GROUP BY stockpile, stock_date, opening_tonnes
WINDOW to_date AS (PARTITION BY stockpile ORDER BY stock_date NULLS LAST)
