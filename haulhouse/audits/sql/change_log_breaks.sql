-- Each change against the one before it for the same trip.
WITH linked AS (
    SELECT
        c.trip_id, c.log_position, p.log_position AS previous_position, c.op, p.op AS previous_op,
        to_json(c."before") AS claimed,
        to_json(p."after") AS known
    FROM ${trip_changes} c
    ASOF JOIN ${trip_changes} p ON p.trip_id = c.trip_id AND p.log_position < c.log_position
), compared AS (
    SELECT
        *,
        if(op = 'u' AND claimed IS NOT NULL AND known IS NOT NULL, array_to_string([
            name FOR name IN list_sort(json_keys(claimed))
            IF name <> 'trip_id' AND (claimed ->> name) IS DISTINCT FROM (known ->> name)
        ], ','), NULL) AS differing_fields
    FROM linked
)
SELECT
    trip_id, log_position, previous_position, op,
    CASE WHEN op = 'c' AND previous_op <> 'd' THEN 'inserted_again'
         WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'changed_after_delete'
         WHEN differing_fields <> '' THEN 'differs' END AS problem,
    differing_fields
FROM compared
WHERE problem IS NOT NULL
