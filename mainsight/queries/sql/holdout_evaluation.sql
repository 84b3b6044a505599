-- Each point's error on the held-out times.
-- Uses: predicted_pressure
-- Reads early_samples as own_samples
WITH earlier AS (
    SELECT point_id, avg(measured) AS usual
    FROM predicted_pressure
    WHERE ts < TIMESTAMP '2022-06-27'
    GROUP BY ALL
)
SELECT point_id, count(*) AS n_test, avg(predicted - measured) AS bias,
       avg(abs(predicted - measured)) AS mae, sqrt(avg(pow(predicted - measured, 2))) AS rmse,
       sqrt(avg(pow(usual - measured, 2))) AS baseline_rmse
FROM predicted_pressure JOIN earlier USING (point_id)
WHERE ts >= TIMESTAMP '2022-06-27' AND predicted IS NOT NULL
GROUP BY ALL
