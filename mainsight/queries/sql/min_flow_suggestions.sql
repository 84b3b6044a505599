-- The cut of each meter's binned flows that leaves the least variance within the two sides.
-- Uses: series
WITH flows AS (
    SELECT point_id, if(isnan(min_flow), NULL, min_flow) AS min_flow, reading,
           floor(ln(1 + greatest(reading, 0)) * 20) AS bin
    FROM pressure_points JOIN areas USING (area_id) JOIN series USING (network_id)
    WHERE signal_name = nullif(flow_signal, '') AND reading IS NOT NULL
), cuts AS (
    SELECT point_id, count(*) AS n_readings, min_flow,
           count(*) FILTER (reading < min_flow) AS n_idle,
           exp((cut + 1 + min(bin) FILTER (bin > cut)) / 40) - 1 AS flow,
           count(*) FILTER (bin <= cut) AS n_low,
           avg(bin) FILTER (bin > cut) - avg(bin) FILTER (bin <= cut) AS distance,
           (n_low * var_pop(bin) FILTER (bin <= cut)
            + (n_readings - n_low) * var_pop(bin) FILTER (bin > cut)) / n_readings AS spread,
           1 - spread / var_pop(bin) AS separation,
           distance >= 5 * sqrt(spread) AND 50 * least(n_low, n_readings - n_low) >= n_readings
               AS two_humps
    FROM flows JOIN (SELECT DISTINCT point_id, bin AS cut FROM flows) USING (point_id)
    GROUP BY point_id, min_flow, cut
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY separation DESC, cut) = 1
)
SELECT point_id, n_readings, min_flow, n_idle, if(two_humps, 'two_regimes', 'one_regime') AS status,
       if(two_humps, flow, NULL) AS suggested_min_flow,
       if(two_humps, n_low, NULL) AS n_idle_suggested, separation
FROM cuts
