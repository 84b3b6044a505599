-- The times at which all present signals of a network are valid.
-- Uses: present_signals
SELECT network_id, ts
FROM series
JOIN (SELECT network_id, count(*) AS n_present FROM present_signals GROUP BY ALL) USING (network_id)
WHERE ts > TIMESTAMP '2000-01-01' AND ts < TIMESTAMP '2100-01-01'
GROUP BY network_id, ts, n_present
HAVING count(reading) = n_present
