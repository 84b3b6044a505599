-- Measured, filled and missing buckets per signal and day.
-- Uses: resampled_series, raw_bucket_envelope
SELECT network_id, signal_name, ts::DATE AS cal_day, count(*) AS n_buckets,
       count(n_readings) AS n_observed, count(reading) FILTER (n_readings IS NULL) AS n_filled,
       count(*) FILTER (reading IS NULL) AS n_missing,
       n_filled / nullif(n_observed + n_filled, 0) AS filled_share
FROM resampled_series LEFT JOIN raw_bucket_envelope USING (network_id, signal_name, ts)
GROUP BY 1, 2, 3
