-- Where each fit's complete times went.
-- Uses: filtered_inputs
WITH offered AS (
    SELECT point_id, station_id, regime, count(*) AS n_times,
           bool_and(list_count(flows) = len(flows) AND station_pressure + point_pressure IS NOT NULL
                    AND (regime = 'NoFlow' OR point_flow IS NOT NULL)) AS has_inputs
    FROM fit_inputs
    GROUP BY ALL
), filtered AS (
    SELECT point_id, station_id, regime, count(*) FILTER (NOT changed) AS n_unchanged,
           count(*) FILTER (changed AND in_regime) AS n_kept
    FROM filtered_inputs
    GROUP BY ALL
)
SELECT point_id, station_id, regime, coalesce(n_times, 0) AS n_complete,
       if(has_inputs, 0, n_complete) AS n_no_input,
       if(has_inputs, coalesce(n_unchanged, 0), 0) AS n_stale,
       if(has_inputs, n_complete - coalesce(n_unchanged + n_kept, 0), 0) AS n_other_regime,
       coalesce(n_kept, 0) AS n_rows
FROM fit_grid
LEFT JOIN offered USING (point_id, station_id, regime)
LEFT JOIN filtered USING (point_id, station_id, regime)
