-- Connected groups of areas.
-- Uses: area_links
WITH RECURSIVE joins AS (
    SELECT source_area_id AS a, dest_area_id AS b FROM area_links
    UNION ALL
    SELECT dest_area_id, source_area_id FROM area_links
), reached AS (
    SELECT area_id, network_id, area_id AS other FROM areas
    UNION
    SELECT area_id, network_id, b FROM reached JOIN joins ON a = other
)
SELECT r.area_id, network_id, min(other) AS zone_id, count(DISTINCT other) AS n_areas,
       count(station_id) AS n_stations
FROM reached r LEFT JOIN stations s ON s.area_id = r.other
GROUP BY ALL
