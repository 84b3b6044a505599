-- Pressure bands trained and scored on the freshly resampled series.
-- Uses: pressure_bands
-- Reads prepared_series as series
SELECT point_id, ts, measured, predicted, lower_bound, upper_bound FROM pressure_bands
