-- Each fit under three ridge penalties.
-- Uses: sample_errors
-- Reads penalised_samples as own_samples
SELECT point_id, station_id, regime, sample AS penalty_percent,
       (generate_subscripts(coefficients, 1) - 1)::INT AS slot, unnest(coefficients) AS coefficient,
       intercept, mse
FROM sample_errors
