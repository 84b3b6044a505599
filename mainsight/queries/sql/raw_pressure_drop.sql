-- Every point reading against each station's latest one.
-- Uses: raw_readings, routes
WITH at_points AS (
    SELECT r.*, p.ts, p.reading
    FROM routes r
    JOIN raw_readings p ON p.network_id = r.network_id AND p.signal_name = r.point_gauge
)
SELECT point_id, station_id, p.ts, p.reading AS point_pressure, s.ts AS station_ts,
       if(abs(s.reading - p.reading) <= 1e-9, 0, s.reading - p.reading) AS pressure_drop
FROM at_points p
ASOF LEFT JOIN raw_readings s
    ON s.network_id = p.network_id AND s.signal_name = p.station_gauge AND p.ts >= s.ts
