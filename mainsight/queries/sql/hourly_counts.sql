-- Readings per signal and hour that has any.
-- Uses: raw_readings
SELECT network_id, signal_name, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
       count(*) >= 60 AS on_target
FROM raw_readings
GROUP BY ALL
