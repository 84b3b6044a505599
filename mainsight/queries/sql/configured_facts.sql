-- The facts of listed tags from the start of the extraction on.
SELECT signal_id, network_id, tag, date_key, ts, if(isfinite(reading), reading, NULL) AS reading
FROM measurements JOIN signals USING (signal_id) SEMI JOIN signal_config USING (network_id, tag)
WHERE date_key >= TIMESTAMP '2022-07-01'
