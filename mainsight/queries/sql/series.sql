-- The stored history, with invalid readings as null.
SELECT network_id, signal_name, ts, if(isfinite(reading), reading, NULL) AS reading
FROM series_history
