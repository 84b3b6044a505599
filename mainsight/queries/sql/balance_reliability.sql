-- Each balance with its missing and stuck meters.
-- Uses: flow_balance, quality_codes
WITH meters AS (
    SELECT DISTINCT area_id, signal_name
    FROM areas JOIN signal_config USING (network_id)
    WHERE area_name IN (source_area, dest_area) AND signal_name IS NOT NULL
)
SELECT area_id, ts, consumption, count(signal_name) AS n_meters,
       count(signal_name) FILTER (coalesce(code, 7) = 7) AS n_missing,
       count(*) FILTER (code = 4) AS n_stuck,
       n_meters > 0 AND n_missing = 0 AND n_stuck = 0 AS reliable
FROM flow_balance
LEFT JOIN meters USING (area_id)
LEFT JOIN quality_codes USING (network_id, signal_name, ts)
GROUP BY area_id, ts, consumption
