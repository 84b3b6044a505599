-- Prediction errors per point and day.
-- Uses: predicted_pressure
WITH errors AS (
    SELECT point_id, ts::DATE AS cal_day, predicted - measured AS miss
    FROM predicted_pressure
    WHERE predicted IS NOT NULL
)
SELECT point_id, cal_day, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse,
       (SELECT avg(miss) FROM errors w
        WHERE w.point_id = e.point_id AND w.cal_day BETWEEN e.cal_day - 6 AND e.cal_day) AS week_bias
FROM errors e
GROUP BY point_id, cal_day
