-- Each contest's winner before and after the fresh series is archived.
-- Uses: best_fits, retrained_rows
WITH before AS (
    SELECT point_id, regime, station_id, b.n_rows, b.mse,
           avg((pressure_drop - intercept - list_dot_product(coefficients, squared_flows)) ** 2)
               AS stale_mse
    FROM best_fits b JOIN fitted_models USING (point_id, station_id, regime)
    LEFT JOIN retrained_rows USING (point_id, station_id, regime)
    GROUP BY ALL
), after AS (
    SELECT DISTINCT point_id, regime, station_id, n_rows, mse FROM retrained_rows WHERE n_rows > 0
)
SELECT point_id, regime,
       b.station_id AS old_station_id, b.n_rows AS old_n_rows, b.mse AS old_mse,
       a.station_id AS new_station_id, a.n_rows AS new_n_rows, a.mse AS new_mse, stale_mse,
       CASE WHEN b.station_id IS NULL THEN 'added' WHEN a.station_id IS NULL THEN 'dropped'
            WHEN a.station_id = b.station_id THEN 'refitted' ELSE 'switched' END AS change_kind
FROM before b FULL JOIN after a USING (point_id, regime)
