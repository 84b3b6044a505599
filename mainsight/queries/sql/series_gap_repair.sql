-- Every present signal at every time, with gaps estimated from the best correlated good signal.
-- Uses: quality_codes, present_signals, network_times
WITH good AS (
    SELECT * FROM quality_codes WHERE code = 1
), lines AS (
    SELECT network_id, s.signal_name, d.signal_name AS donor_signal,
           corr(s.reading, d.reading) AS correlation, regr_slope(s.reading, d.reading) AS slope,
           regr_intercept(s.reading, d.reading) AS intercept
    FROM good s JOIN good d USING (network_id, ts)
    WHERE s.signal_name != d.signal_name
    GROUP BY ALL
    HAVING count(*) >= 96 AND count(DISTINCT s.reading) > 1 AND count(DISTINCT d.reading) > 1
), cells AS (
    SELECT * FROM present_signals JOIN network_times USING (network_id)
    LEFT JOIN series USING (network_id, signal_name, ts)
), strongest AS (
    SELECT c.network_id, c.signal_name, c.ts, donor_signal, correlation,
           intercept + slope * d.reading AS estimate
    FROM cells c JOIN lines l USING (network_id, signal_name)
    JOIN good d ON d.network_id = c.network_id AND d.ts = c.ts AND d.signal_name = l.donor_signal
    WHERE c.reading IS NULL
    QUALIFY max(abs(correlation)) OVER (PARTITION BY c.network_id, c.signal_name, c.ts)
            - abs(correlation) <= 1e-9
), chosen AS (
    SELECT DISTINCT ON (network_id, signal_name, ts) * FROM strongest ORDER BY donor_signal
)
SELECT network_id, signal_name, ts, coalesce(c.reading, estimate) AS reading,
       CASE WHEN c.reading IS NOT NULL THEN 'measured' WHEN estimate IS NOT NULL THEN 'estimated'
            ELSE 'missing' END AS origin,
       donor_signal, correlation
FROM cells c LEFT JOIN chosen USING (network_id, signal_name, ts)
