-- Runs of raw pressure readings on one side of the allowed range.
-- Uses: raw_readings, signal_catalog
WITH sides AS (
    SELECT *, CASE WHEN reading > 600 THEN 'high' WHEN reading < 100 THEN 'low' END AS side
    FROM raw_readings JOIN signal_catalog USING (network_id, signal_name)
    WHERE is_pressure
), runs AS (
    SELECT *, lead(ts) OVER signal AS following_ts,
           row_number() OVER signal - row_number() OVER same_side AS run
    FROM sides
    WINDOW signal AS (PARTITION BY network_id, signal_name ORDER BY ts),
           same_side AS (PARTITION BY network_id, signal_name, side ORDER BY ts)
)
SELECT network_id, signal_name, min(ts) AS start_ts, max(ts) AS end_ts, side, count(*) AS n_readings,
       if(side = 'high', max(reading), min(reading)) AS extreme_reading,
       last(following_ts ORDER BY ts) AS next_ts
FROM runs
WHERE side IS NOT NULL
GROUP BY network_id, signal_name, side, run
