-- The bands of the July study, with the code of each point's gauge under limits of 250 and 450.
-- Uses: pressure_bands, quality_codes
-- Reads prepared_series as series
-- Reads study_facts as usable_facts
-- Reads study_times as complete_times
SELECT point_id, b.ts,
       CASE WHEN code IN (4, 7) THEN code WHEN is_pressure AND reading < 250 THEN 3
            WHEN is_pressure AND reading > 450 THEN 2 ELSE 1 END AS code,
       measured, predicted, lower_bound, upper_bound
FROM pressure_bands b
JOIN (SELECT DISTINCT point_id, network_id, point_gauge AS signal_name FROM routes) USING (point_id)
JOIN quality_codes USING (network_id, signal_name, ts)
LEFT JOIN signal_catalog USING (network_id, signal_name)
