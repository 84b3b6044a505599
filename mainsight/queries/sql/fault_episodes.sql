-- Runs of one fault code per signal.
-- Uses: quality_codes
WITH faults AS (
    SELECT *, epoch_us(ts) % 900000000 AS phase FROM quality_codes WHERE code <> 1
), runs AS (
    SELECT *, epoch_us(ts) - 900000000 * row_number() OVER (
                  PARTITION BY network_id, signal_name, code, phase ORDER BY ts) AS run
    FROM faults
)
SELECT network_id, signal_name, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, code,
       count(*) AS n_cells, min(reading) AS min_reading, max(reading) AS max_reading
FROM runs
GROUP BY network_id, signal_name, code, run
