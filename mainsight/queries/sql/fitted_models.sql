-- The least-squares model of each fit with training rows.
-- Uses: sample_errors
SELECT * EXCLUDE (sample) REPLACE (if(mse < 1e-9, 0, mse) AS mse) FROM sample_errors
