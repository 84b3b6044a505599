-- Each day's error of a model of the week before.
-- Uses: sample_errors
-- Reads weekly_samples as own_samples
SELECT point_id, station_id, regime, sample AS cal_day, n_rows AS n_train, count(*) AS n_test,
       sqrt(mse) AS train_rmse,
       sqrt(avg(pow(pressure_drop - intercept - list_dot_product(coefficients, squared_flows), 2)))
           AS test_rmse
FROM sample_errors
JOIN (SELECT *, ts::DATE AS sample FROM training_sets) USING (point_id, station_id, regime, sample)
WHERE n_rows >= 20
GROUP BY ALL
