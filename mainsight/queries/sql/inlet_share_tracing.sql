-- Each inlet's share, as the sum over all walks from it until they fade out.
-- Uses: series
WITH RECURSIVE feeds AS (
    SELECT d.area_id, ts::DATE AS cal_day, s.area_id AS origin_id, c.signal_name,
           sum(reading) / sum(sum(reading)) OVER (PARTITION BY d.area_id, ts::DATE) AS share
    FROM signal_config c
    JOIN series USING (network_id, signal_name)
    JOIN areas d ON d.network_id = c.network_id AND d.area_name = c.dest_area
    LEFT JOIN areas s ON s.network_id = c.network_id AND s.area_name = c.source_area
    WHERE reading > 0 AND source_area IS DISTINCT FROM dest_area
    GROUP BY 1, 2, 3, 4
), walks AS (
    SELECT area_id, cal_day, signal_name AS inlet_signal, share, 1 AS hops
    FROM feeds
    WHERE origin_id IS NULL
    UNION ALL
    SELECT f.area_id, f.cal_day, inlet_signal, sum(w.share * f.share), hops + 1
    FROM walks w JOIN feeds f ON f.origin_id = w.area_id AND f.cal_day = w.cal_day
    WHERE w.share > 1e-13 OR hops < 100
    GROUP BY f.area_id, f.cal_day, inlet_signal, hops
)
SELECT area_id, cal_day, inlet_signal, sum(share) AS supply_share FROM walks GROUP BY ALL
