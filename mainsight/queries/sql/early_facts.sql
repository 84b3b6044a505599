-- The usable facts that were booked before 4 July.
-- Uses: tag_names
SELECT network_id, signal_name, ts, reading, date_key
FROM measurements JOIN signals USING (signal_id) JOIN tag_names USING (network_id, tag)
WHERE date_key >= TIMESTAMP '2022-07-01' AND date_key < TIMESTAMP '2022-07-04'
  AND signal_name IS NOT NULL AND ts IS NOT NULL AND isfinite(reading)
