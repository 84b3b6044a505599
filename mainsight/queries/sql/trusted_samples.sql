-- The rows to regress: all of them, and those whose input signals all have a good code.
-- Uses: training_sets, quality_codes_with_rules
WITH inputs AS (
    SELECT point_id, station_id, regime, network_id,
           unnest([point_gauge, station_gauge] || features[2:]) AS signal_name
    FROM fit_grid JOIN routes USING (point_id, station_id, network_id)
), distrusted AS (
    SELECT * FROM inputs JOIN quality_codes_with_rules USING (network_id, signal_name) WHERE code <> 1
)
SELECT *, 'all' AS sample, 0 AS penalty FROM training_sets
UNION ALL
SELECT *, 'trusted', 0 FROM training_sets ANTI JOIN distrusted USING (point_id, station_id, regime, ts)
