-- Each feature's mean, scale and standardised range per fit.
-- Uses: training_sets
WITH moments AS (
    SELECT point_id, station_id, regime, slot, count(*) AS n_rows, favg(x) AS feature_mean,
           stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high,
           deviation <= 1e-9 * feature_mean AS constant
    FROM (SELECT *, unnest(squared_flows) AS x, generate_subscripts(squared_flows, 1) - 1 AS slot
          FROM training_sets)
    GROUP BY 1, 2, 3, 4
)
SELECT point_id, station_id, regime, slot::INT AS slot, features[slot + 1] AS feature, n_rows,
       feature_mean, if(constant, 1, deviation) AS feature_scale,
       if(constant, 0, (low - feature_mean) / deviation) AS z_min,
       if(constant, 0, (high - feature_mean) / deviation) AS z_max
FROM moments JOIN fit_grid USING (point_id, station_id, regime)
