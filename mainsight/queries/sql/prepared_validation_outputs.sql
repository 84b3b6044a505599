-- Codes and balances of the freshly resampled series.
-- Uses: validation_outputs
-- Reads prepared_series as series
SELECT * FROM validation_outputs
