-- The least growth of all flows that brings each point down to the minimum pressure.
-- Uses: winning_inputs, quality_codes
WITH flagged AS (
    SELECT DISTINCT point_id, station_id, regime, ts, true AS is_flagged
    FROM fit_grid JOIN routes USING (point_id, station_id, network_id)
    JOIN quality_codes USING (network_id)
    WHERE code != 1 AND list_contains(features[2:] || [point_gauge, station_gauge], signal_name)
      AND NOT (code = 4 AND reading = 0 AND signal_name != point_gauge)
), limits AS (
    SELECT point_id, ts, list_dot_product(coefficients, [q * q FOR q IN flows]) AS friction,
           station_pressure - intercept - 100 AS reserve,
           is_flagged IS TRUE OR abs(reserve + 100 - friction - measured) > 50 AS left_out,
           CASE WHEN left_out THEN NULL WHEN reserve <= 0 THEN 0
                WHEN friction > 1e-9 THEN 100 * sqrt(reserve / friction) END AS flow_percent
    FROM winning_inputs LEFT JOIN flagged USING (point_id, station_id, regime, ts)
    WHERE regime IS NOT NULL
)
SELECT point_id, area_id, count(*) AS n_times, count(*) FILTER (left_out) AS n_left_out,
       min(flow_percent) AS max_flow_percent,
       first(ts ORDER BY flow_percent, ts) FILTER (flow_percent IS NOT NULL) AS tightest_ts,
       (max_flow_percent - min(max_flow_percent) OVER (PARTITION BY area_id) <= 1e-6) IS TRUE
           AS limits_area
FROM limits JOIN pressure_points USING (point_id)
GROUP BY point_id, area_id
