-- Each fit's error over five folds of days, and its rank.
-- Uses: regressions
-- Reads fold_samples as own_samples
WITH models AS (
    SELECT * EXCLUDE (n_rows) FROM regressions
    QUALIFY count(*) FILTER (n_rows >= 20) OVER (PARTITION BY point_id, station_id, regime) = 5
), errors AS (
    SELECT point_id, station_id, regime, count(*) AS n_rows, count(DISTINCT sample)::INT AS n_folds,
           avg(pow(pressure_drop - intercept - list_dot_product(coefficients, squared_flows), 2))
               AS mse,
           if(mse < 1e-9, 0, mse) AS cv_mse
    FROM models
    JOIN (SELECT *, (ts::DATE - DATE '1970-01-01') % 5 AS sample FROM training_sets)
        USING (point_id, station_id, regime, sample)
    GROUP BY point_id, station_id, regime
)
SELECT * EXCLUDE (mse),
       (SELECT 1 + count(*) FROM errors o
        WHERE o.point_id = e.point_id AND o.regime = e.regime
          AND e.cv_mse - o.cv_mse > 1e-6 * e.cv_mse)::INT AS cv_rank
FROM errors e
