-- The times of the July study at which all present signals of a network are valid.
-- Uses: present_signals
SELECT network_id, ts
FROM series
JOIN (SELECT network_id, count(*) AS n_present FROM present_signals GROUP BY ALL) USING (network_id)
WHERE ts > TIMESTAMP '2022-07-01 06:00:00' AND ts < TIMESTAMP '2022-07-04 18:00:00'
GROUP BY network_id, ts, n_present
HAVING count(reading) = n_present
