-- Each point's predicted pressure, rounded so that equal predictions compare equal.
-- Uses: winning_inputs
SELECT point_id, ts, regime, station_id, measured,
       round(station_pressure - intercept - list_dot_product(coefficients, [q * q FOR q IN flows]),
             10) AS predicted
FROM winning_inputs
