-- The times offered to each fit's change filter, and whether all inputs changed.
-- Uses: fit_inputs
WITH offered AS (
    SELECT *, flows || [station_pressure, point_pressure] AS inputs
    FROM fit_inputs
    WHERE regime <> 'ZeroFlow' OR point_flow < min_flow
), linked AS (
    SELECT *, lag(inputs) OVER (PARTITION BY point_id, station_id, regime ORDER BY ts) AS previous
    FROM offered
)
SELECT *,
       list_bool_and([(abs(x - previous[i]) > 1e-9) IS TRUE FOR x, i IN inputs]) AS changed,
       regime <> 'Flow' OR (point_flow > min_flow) IS TRUE AS in_regime
FROM linked
