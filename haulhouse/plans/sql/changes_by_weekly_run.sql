-- Bronze rows with the first weekly run that sees each.
SELECT
    *,
    CASE WHEN ingested_at <= TIMESTAMP '2025-04-14' THEN 1
         WHEN ingested_at <= TIMESTAMP '2025-04-21' THEN 2
         ELSE 3 END AS run_no
FROM ${bronze_haulage_trips}
