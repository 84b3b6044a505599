-- The interpolated 15-minute series.
-- Uses: bucket_means
SELECT network_id, signal_name, ts, reading FROM bucket_means WHERE bucket_minutes = 15
