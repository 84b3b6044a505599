-- The in-sample quality of every fit.
-- Uses: fitted_models
WITH spread AS (
    SELECT point_id, station_id, regime, var_pop(pressure_drop) AS variance
    FROM training_sets
    GROUP BY ALL
)
SELECT point_id, station_id, regime, fit_name, features, coalesce(m.n_rows, 0) AS n_rows, mse,
       sqrt(mse) AS rmse,
       CASE WHEN m.n_rows < 2 THEN NULL WHEN variance < 1e-9 THEN 1 ELSE 1 - mse / variance END AS r2
FROM fit_grid
LEFT JOIN fitted_models m USING (point_id, station_id, regime)
LEFT JOIN spread USING (point_id, station_id, regime)
