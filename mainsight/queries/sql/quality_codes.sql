-- One code per cell.
-- Uses: series, signal_catalog
SELECT c.network_id, c.signal_name, c.ts, c.reading,
       CASE WHEN c.reading IS NULL THEN 7 WHEN c.reading = e.reading THEN 4
            WHEN is_pressure AND c.reading < 100 THEN 3 WHEN is_pressure AND c.reading > 600 THEN 2
            ELSE 1 END AS code
FROM series c
LEFT JOIN signal_catalog USING (network_id, signal_name)
LEFT JOIN series e ON e.network_id = c.network_id AND e.signal_name = c.signal_name
                  AND e.ts = c.ts - INTERVAL 15 MINUTE
