-- The line through each point's daily median offset.
-- Uses: predicted_pressure
WITH days AS (
    SELECT point_id, ts::DATE AS cal_day, ts::DATE - DATE '2000-01-01' AS x,
           median(measured - predicted) AS y
    FROM predicted_pressure
    WHERE predicted IS NOT NULL
    GROUP BY ALL
)
SELECT point_id, count(*) AS n_days, max(cal_day) AS last_day,
       if(n_days > 1, regr_intercept(y, x) + regr_slope(y, x) * max(x), NULL) AS last_offset,
       if(n_days > 1, regr_slope(y, x), NULL) AS drift_per_day, regr_r2(y, x) AS r2,
       (n_days >= 5 AND abs(drift_per_day) >= 0.1 AND r2 >= 0.8) IS TRUE AS drifting
FROM days
GROUP BY point_id
