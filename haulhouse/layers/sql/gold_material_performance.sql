-- The gold material table of the whole raw table.
WITH changes AS ${bronze_haulage_trips}
SELECT * FROM ${material_performance_of_changes}
