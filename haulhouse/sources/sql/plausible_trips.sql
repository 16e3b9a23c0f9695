-- Standardised trips completed in between a minute and a day.
SELECT * FROM ${completed_trips} WHERE minutes BETWEEN 1 AND 1440
