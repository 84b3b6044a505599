-- Each fit's inputs at every complete time of its network; a signal that is not present is null.
-- Uses: fit_grid, complete_times, flow_balance
WITH wide AS (
    SELECT network_id, ts, map(list(signal_name), list(reading)) AS readings
    FROM series JOIN complete_times USING (network_id, ts)
    GROUP BY ALL
)
SELECT point_id, station_id, regime, ts, min_flow,
       [consumption] || [readings[name] FOR name IN features[2:]] AS flows,
       readings[point_meter] AS point_flow, readings[station_gauge] AS station_pressure,
       readings[point_gauge] AS point_pressure
FROM fit_grid
JOIN routes USING (point_id, station_id, network_id)
JOIN wide USING (network_id)
JOIN flow_balance USING (area_id, network_id, ts)
