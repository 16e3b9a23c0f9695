-- Trips with both a delete and a history.
WITH changes AS MATERIALIZED ${bronze_haulage_trips},
deletes AS (
    SELECT DISTINCT ON (trip_id)
        trip_id, file_name AS delete_file, "row_number" AS delete_row_number
    FROM ${parsed_payloads}
    WHERE marker = 'true'
    ORDER BY file_name DESC, "row_number" DESC
), held AS (
    SELECT
        trip_id,
        count(*) AS silver_rows,
        count(*) FILTER (current_status = 'IDLE') AS idle_rows,
        sum(cycle_time_minutes)::BIGINT AS cycle_minutes
    FROM ${history_of_changes}
    GROUP BY trip_id
)
SELECT
    deletes.*,
    EXISTS (
        SELECT 1 FROM changes
        WHERE changes.trip_id = deletes.trip_id
            AND (source_file, source_row_number) > (delete_file, delete_row_number)
    ) AS restored,
    silver_rows, idle_rows, cycle_minutes
FROM deletes JOIN held USING (trip_id)
