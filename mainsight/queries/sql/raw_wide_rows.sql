-- One row per network and instant, with a slot per signal.
-- Uses: timeline_cells
SELECT network_id, ts, row_no, list(reading ORDER BY signal_name) AS readings,
       count(reading)::INT AS n_present
FROM timeline_cells
GROUP BY ALL
