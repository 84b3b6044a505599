-- Unusable facts with the first reason that applies.
-- Uses: tag_names
SELECT m.signal_id, date_key, ts, if(isfinite(m.reading), m.reading, NULL) AS reading,
       CASE WHEN date_key < TIMESTAMP '2022-07-01' THEN 'before_start'
            WHEN s.signal_id IS NULL THEN 'unknown_signal'
            WHEN signal_name IS NULL THEN 'not_configured'
            WHEN ts IS NULL THEN 'no_time'
            WHEN isfinite(m.reading) IS NOT TRUE THEN 'no_reading' END AS reason
FROM measurements m
LEFT JOIN signals s ON s.signal_id = m.signal_id
LEFT JOIN tag_names USING (network_id, tag)
WHERE reason IS NOT NULL
