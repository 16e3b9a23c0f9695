-- The four codes of each trip before and after cleaning.
SELECT
    trip_id,
    cleaned[1] AS truck_id,
    cleaned[2] AS pit_location,
    cleaned[3] AS dump_location,
    cleaned[4] AS material_type,
    len([i FOR i IN [1, 2, 3, 4] IF codes[i] <> cleaned[i]])::INT AS cleaned_fields,
    (4 - list_count(codes))::INT AS defaulted_fields
FROM (
    SELECT
        trip_id,
        [equipment_id, source_location_id, destination_location_id, material_type] AS codes,
        [coalesce(upper(trim(code, ' ')), 'n/a') FOR code IN codes] AS cleaned
    FROM haulage_trips
)
