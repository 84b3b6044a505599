-- Predictions with their point's name and the offsets of their band.
-- Uses: pressure_bands
SELECT point_id, ts, point_name, measured, predicted, limit_low, limit_high
FROM pressure_bands JOIN pressure_points USING (point_id)
