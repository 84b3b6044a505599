-- Signals and balances at the complete times.
-- Uses: complete_times, flow_balance
SELECT network_id, ts, false AS is_balance, signal_name AS series_name, reading
FROM series JOIN complete_times USING (network_id, ts)
WHERE reading IS NOT NULL
UNION ALL
SELECT network_id, ts, true, area_name, consumption
FROM flow_balance JOIN complete_times USING (network_id, ts)
