-- Each fit's inputs at the complete times of the freshly resampled series.
-- Uses: fit_inputs
-- Reads prepared_series as series
SELECT * FROM fit_inputs
