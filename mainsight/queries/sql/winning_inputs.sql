-- Each point's measured pressure and flow, with the inputs and model of the fit that applies.
-- Uses: best_fits
WITH times AS (
    SELECT DISTINCT point_id, ts, point_pressure AS measured, point_flow AS flow,
           CASE WHEN regime = 'NoFlow' THEN regime
                WHEN point_flow < min_flow
                 AND point_id IN (SELECT point_id FROM best_fits WHERE regime = 'ZeroFlow')
                THEN 'ZeroFlow' ELSE 'Flow' END AS wanted
    FROM fit_inputs
    WHERE point_pressure IS NOT NULL
      AND (regime = 'Flow' OR point_id IN (SELECT point_id FROM routes WHERE point_meter IS NULL))
)
SELECT t.point_id, t.ts, b.regime, b.station_id, measured, flow, station_pressure, flows,
       intercept, coefficients
FROM times t
LEFT JOIN best_fits b ON b.point_id = t.point_id AND b.regime = t.wanted
LEFT JOIN (SELECT * FROM fitted_models JOIN fit_inputs USING (point_id, station_id, regime)) m
    ON m.point_id = b.point_id AND m.station_id = b.station_id AND m.regime = b.regime
   AND m.ts = t.ts
