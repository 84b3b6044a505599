-- The modelled pressure at the times when a point's gauge is not good.
-- Uses: best_fits, quality_codes
WITH wide AS (
    SELECT network_id, ts, map(list(signal_name), list(reading)) AS readings,
           map(list(signal_name), list(code)) AS codes
    FROM quality_codes
    GROUP BY ALL
), options AS (
    SELECT point_id, ts, regime, coalesce(codes[point_gauge], 7) AS code,
           readings[point_meter] < min_flow AS idle, readings[station_gauge] - intercept AS head,
           [coefficients[i] * q * q
            FOR q, i IN [consumption] || [readings[name] FOR name IN features[2:]]] AS terms
    FROM best_fits
    JOIN fitted_models USING (point_id, station_id, regime)
    JOIN fit_grid USING (point_id, station_id, regime)
    JOIN routes USING (point_id, station_id, network_id)
    JOIN wide USING (network_id)
    JOIN flow_balance USING (area_id, network_id, ts)
)
SELECT point_id, ts, code,
       first(if(list_count(terms) = len(terms), head - list_sum(terms), NULL) ORDER BY regime DESC)
           FILTER (regime <> 'ZeroFlow' OR idle) AS estimate
FROM options
WHERE code <> 1
GROUP BY ALL
