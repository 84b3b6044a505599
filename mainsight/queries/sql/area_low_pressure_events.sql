-- The times at which two or more points of an area are low.
-- Uses: band_sides
WITH located AS (
    SELECT *, max(excess) FILTER (side = 'low') OVER (PARTITION BY area_id, ts) AS max_deficit
    FROM band_sides JOIN pressure_points USING (point_id) JOIN flow_balance USING (area_id, ts)
)
SELECT area_id, ts, count(*) AS n_points, count(*) FILTER (side = 'low') AS n_low, max_deficit,
       min(point_id) FILTER (side = 'low' AND max_deficit - excess <= 1e-9) AS worst_point_id,
       consumption
FROM located
GROUP BY ALL
HAVING n_low >= 2
