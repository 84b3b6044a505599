-- Each point with each station of its area.
SELECT point_id, station_id, area_id, network_id, point_name, station_name, ordinal, balance_signal,
       p.pressure_signal AS point_gauge, nullif(flow_signal, '') AS point_meter,
       if(isnan(min_flow), NULL, min_flow) AS min_flow,
       s.pressure_signal AS station_gauge, coalesce(flow_signals, []) AS station_meters
FROM pressure_points p JOIN areas USING (area_id) JOIN stations s USING (area_id)
