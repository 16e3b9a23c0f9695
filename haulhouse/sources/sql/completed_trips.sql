-- Standardised trips that reached IDLE.
SELECT * FROM ${standardised_trips} WHERE current_status = 'IDLE'
