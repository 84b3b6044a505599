-- Every area's inflow, outflow and consumption per time, summed exactly.
-- Uses: network_times
WITH sums AS (
    SELECT area_id, t.ts, a.network_id, area_name, balance_signal,
           coalesce(sum(reading::DECIMAL(38, 11)) FILTER (dest_area = area_name), 0) AS entering,
           coalesce(sum(reading::DECIMAL(38, 11)) FILTER (source_area = area_name), 0) AS leaving
    FROM areas a
    JOIN network_times t USING (network_id)
    LEFT JOIN (series JOIN signal_config USING (network_id, signal_name)) USING (network_id, ts)
    GROUP BY ALL
)
SELECT * EXCLUDE (entering, leaving),
       if(abs(entering) <= 1e-9, 0, entering)::DOUBLE AS inflow,
       if(abs(leaving) <= 1e-9, 0, leaving)::DOUBLE AS outflow,
       if(abs(entering - leaving) <= 1e-9, 0, entering - leaving)::DOUBLE AS consumption
FROM sums
