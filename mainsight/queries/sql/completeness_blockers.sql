-- The times that each present signal lacks.
-- Uses: present_signals, network_times
WITH cells AS (
    SELECT *, count(*) FILTER (reading IS NULL) OVER (PARTITION BY network_id, ts) AS n_gaps
    FROM present_signals
    JOIN network_times USING (network_id)
    LEFT JOIN series USING (network_id, signal_name, ts)
)
SELECT network_id, signal_name, count(*) AS n_times, count(*) FILTER (n_gaps = 0) AS n_complete,
       count(*) FILTER (reading IS NULL) AS n_lacking,
       count(*) FILTER (reading IS NULL AND n_gaps = 1) AS n_sole
FROM cells
GROUP BY ALL
