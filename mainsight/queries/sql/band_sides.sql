-- The rows that have a band, with the side on which they leave it.
-- Uses: pressure_bands
SELECT *, CASE WHEN lower_bound - measured > 1e-6 THEN 'low'
               WHEN measured - upper_bound > 1e-6 THEN 'high' END AS side,
       if(side = 'low', lower_bound - measured, measured - upper_bound) AS excess
FROM pressure_bands
WHERE lower_bound IS NOT NULL
