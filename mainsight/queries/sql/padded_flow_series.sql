-- Every configured flow at every time of its network.
-- Uses: signal_catalog, network_times
SELECT network_id, signal_name, ts, reading,
       count(reading) OVER (PARTITION BY network_id, signal_name) = 0 AS padded
FROM signal_catalog
JOIN network_times USING (network_id)
LEFT JOIN series USING (network_id, signal_name, ts)
WHERE is_flow
