-- Each regression with its mean squared error on its own sample.
-- Uses: regressions
SELECT point_id, station_id, regime, sample, n_rows, intercept, coefficients,
       avg(pow(pressure_drop - intercept - list_dot_product(coefficients, squared_flows), 2)) AS mse
FROM regressions JOIN own_samples USING (point_id, station_id, regime, sample)
GROUP BY ALL
