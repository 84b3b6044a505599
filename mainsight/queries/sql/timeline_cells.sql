-- Every reporting signal at every numbered instant of its network, null where it said nothing.
-- Uses: raw_readings
WITH timeline AS (
    SELECT network_id, ts, row_number() OVER (PARTITION BY network_id ORDER BY ts) AS row_no
    FROM (SELECT DISTINCT network_id, ts FROM raw_readings)
)
SELECT network_id, signal_name, ts, row_no, reading
FROM timeline
JOIN (SELECT DISTINCT network_id, signal_name FROM raw_readings) USING (network_id)
LEFT JOIN raw_readings USING (network_id, signal_name, ts)
