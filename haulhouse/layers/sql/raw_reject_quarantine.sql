-- The raw rows that give no bronze row, with the first reason that applies.
SELECT
    file_name,
    "row_number",
    ingested_at,
    CASE WHEN document IS NULL THEN 'malformed'
         WHEN json_type(document, '$.value') = 'NULL' THEN 'tombstone'
         WHEN trip_id IS NULL THEN 'no_trip_id'
         WHEN marker = 'true' THEN 'deleted'
         WHEN marker IS NULL THEN 'no_marker' END AS reason,
    raw_payload
FROM ${parsed_payloads}
WHERE reason IS NOT NULL
