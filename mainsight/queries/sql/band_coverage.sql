-- The share of measurements inside the band.
-- Uses: band_sides
SELECT point_id, regime, count(*) AS n_rows, count(*) FILTER (side = 'low') AS n_below,
       count(*) FILTER (side = 'high') AS n_above, avg((side IS NULL)::INT) AS coverage,
       avg(upper_bound - lower_bound) AS mean_width
FROM band_sides JOIN predicted_pressure USING (point_id, ts)
GROUP BY ALL
