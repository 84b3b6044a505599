-- Shortest paths between areas.
-- Uses: area_links
WITH RECURSIVE walks AS (
    SELECT source_area_id, dest_area_id, network_id, 1 AS hops FROM area_links
    UNION
    SELECT w.source_area_id, l.dest_area_id, w.network_id, hops + 1
    FROM walks w JOIN area_links l ON l.source_area_id = w.dest_area_id
    WHERE hops < (SELECT count(*) FROM areas a WHERE a.network_id = w.network_id)
)
SELECT source_area_id, dest_area_id, network_id, min(hops) AS hops,
       (dest_area_id, source_area_id) IN (SELECT source_area_id, dest_area_id FROM walks) AS mutual
FROM walks
WHERE source_area_id <> dest_area_id
GROUP BY source_area_id, dest_area_id, network_id
