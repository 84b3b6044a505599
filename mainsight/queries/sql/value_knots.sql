-- Each point's low and high band factor at the mean predictions of its classes.
-- Uses: band_parameters
SELECT point_id, avg_prediction AS value, arg_min(avg_factor + spread_low, class_id) AS low,
       arg_min(avg_factor + spread_high, class_id) AS high
FROM band_parameters
WHERE avg_factor IS NOT NULL
GROUP BY ALL
