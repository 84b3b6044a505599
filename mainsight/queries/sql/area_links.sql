-- The sheet rows that join two different areas.
SELECT c.network_id, signal_name, s.area_id AS source_area_id, d.area_id AS dest_area_id
FROM signal_config c
JOIN areas s ON s.network_id = c.network_id AND s.area_name = c.source_area
JOIN areas d ON d.network_id = c.network_id AND d.area_name = c.dest_area
WHERE s.area_id <> d.area_id
