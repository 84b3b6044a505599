-- The error on each fit's trusted rows, of a model of all rows and of a model of those alone.
-- Uses: regressions
-- Reads trusted_samples as own_samples
WITH errors AS (
    SELECT point_id, station_id, regime, m.sample, n_rows, count(ts) AS n_trusted,
           avg(pow(pressure_drop - intercept - list_dot_product(coefficients, squared_flows), 2))
               AS mse
    FROM regressions m
    LEFT JOIN (FROM own_samples WHERE sample = 'trusted') USING (point_id, station_id, regime)
    GROUP BY ALL
)
SELECT point_id, station_id, regime, max(n_rows - n_trusted) AS n_masked, n_trusted AS n_kept,
       max(if(mse < 1e-9, 0, mse)) FILTER (sample = 'all') AS mse_before,
       max(if(mse < 1e-9, 0, mse)) FILTER (sample = 'trusted') AS mse_after
FROM errors
GROUP BY ALL
