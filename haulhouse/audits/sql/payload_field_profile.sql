-- Every field and JSON type under "value".
WITH objects AS (
    SELECT fields, ingested_at, count(*) OVER () AS payloads
    FROM ${parsed_payloads}
    WHERE json_type(fields) = 'OBJECT'
)
SELECT
    field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(field.type) END AS json_type,
    count(*) AS row_count,
    count(*) / min(payloads) AS share,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    field.key IN (
        'trip_id', 'equipment_id', 'operator_id', 'source_location_id', 'destination_location_id',
        'load_timestamp', 'dump_timestamp', 'material_type', 'current_status', '__deleted'
    ) AS is_declared
FROM objects, json_each(fields) AS field
GROUP BY ALL
