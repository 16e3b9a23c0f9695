-- Every raw row with its payload as JSON, if valid, and the payload's integers and delete marker.
SELECT
    *,
    CASE WHEN json_valid(raw_payload) THEN raw_payload END::JSON AS document,
    document -> '$.value' AS fields,
    [
        try_cast(regexp_extract(spelt, '^-?[0-9]+$') AS BIGINT)
        FOR spelt IN json_extract_string(fields, ['trip_id', 'load_timestamp', 'dump_timestamp'])
    ] AS integers,
    integers[1] AS trip_id,
    fields ->> '__deleted' AS marker
FROM raw_haulage_trips
