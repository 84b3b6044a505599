-- The resampled series as a stand-in for the history, rounded so that equal means compare equal.
-- Uses: resampled_series
SELECT network_id, signal_name, ts, round(reading + 1e-12, 10) AS reading FROM resampled_series
