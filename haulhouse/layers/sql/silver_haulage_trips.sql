-- The status history of the whole raw table.
WITH changes AS ${bronze_haulage_trips}
SELECT * FROM ${history_of_changes}
