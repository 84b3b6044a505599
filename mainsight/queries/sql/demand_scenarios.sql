-- Predictions with all flows scaled.
-- Uses: winning_inputs
WITH scaled AS (
    SELECT point_id, flow_percent, station_pressure - intercept - list_dot_product(
               coefficients, [pow(q * flow_percent / 100, 2) FOR q IN flows]) AS pressure
    FROM (SELECT *, unnest([100, 125, 150, 200]) AS flow_percent FROM winning_inputs)
    WHERE regime IS NOT NULL
)
SELECT point_id, flow_percent, count(*) AS n_rows, avg(pressure) AS mean_pressure,
       min(pressure) AS min_pressure, count(*) FILTER (100 - pressure > 1e-6) AS n_below_minimum
FROM scaled
GROUP BY ALL
