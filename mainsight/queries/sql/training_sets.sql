-- Each fit's training rows.
-- Uses: filtered_inputs
SELECT point_id, station_id, regime, ts, [flow * flow FOR flow IN flows] AS squared_flows,
       station_pressure - point_pressure AS pressure_drop
FROM filtered_inputs
WHERE changed AND in_regime
