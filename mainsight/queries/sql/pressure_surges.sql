-- Sudden pressure steps per signal and day.
-- Uses: raw_readings, signal_catalog
WITH steps AS (
    SELECT network_id, signal_name, ts, reading - lag(reading) OVER signal AS step,
           ts <= lag(ts) OVER signal + INTERVAL 1 MINUTE AS sudden
    FROM raw_readings JOIN signal_catalog USING (network_id, signal_name)
    WHERE is_pressure
    WINDOW signal AS (PARTITION BY network_id, signal_name ORDER BY ts)
)
SELECT network_id, signal_name, ts::DATE AS cal_day, count(*) FILTER (sudden) AS n_steps,
       count(*) FILTER (NOT sudden) AS n_slow_steps,
       count(*) FILTER (sudden AND step > 50 + 1e-9) AS n_rises,
       count(*) FILTER (sudden AND -step > 50 + 1e-9) AS n_falls,
       max(greatest(step, 0)) FILTER (sudden) AS max_rise,
       max(greatest(-step, 0)) FILTER (sudden) AS max_fall
FROM steps
GROUP BY ALL
