-- One row per model and feature.
-- Uses: fitted_models
SELECT point_id, station_id, regime, (generate_subscripts(features, 1) - 1)::INT AS slot,
       unnest(features) AS feature, unnest(coefficients) AS coefficient, intercept, n_rows
FROM fitted_models JOIN fit_grid USING (point_id, station_id, regime)
