-- The captured table's envelopes without tombstones, each once.
SELECT DISTINCT *
FROM trip_change_log
WHERE source_schema = 'dispatch' AND source_table = 'haulage_trips' AND op IS NOT NULL
