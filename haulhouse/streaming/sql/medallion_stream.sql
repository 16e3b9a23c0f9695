-- Streaming ends with the same history as a full rebuild.
SELECT * FROM ${silver_haulage_trips}
