-- The first, last, lowest and highest reading per quarter-hour.
-- Uses: raw_readings
WITH readings AS (
    SELECT network_id, signal_name, ts AS instant, reading,
           time_bucket(INTERVAL 15 MINUTE, ts) AS bucket,
           min(reading) OVER w AS low, max(reading) OVER w AS high
    FROM raw_readings
    WINDOW w AS (PARTITION BY network_id, signal_name, time_bucket(INTERVAL 15 MINUTE, ts))
)
SELECT network_id, signal_name, bucket AS ts, count(*) AS n_readings,
       arg_min(reading, instant) AS first_reading, arg_max(reading, instant) AS last_reading,
       low AS min_reading, min(instant) FILTER (reading - low <= 1e-9) AS min_ts,
       high AS max_reading, min(instant) FILTER (high - reading <= 1e-9) AS max_ts
FROM readings
GROUP BY ALL
