-- Daily volumes between areas.
-- Uses: area_links, series
SELECT source_area_id, dest_area_id, ts::DATE AS cal_day, count(*) AS n_terms,
       coalesce(sum(reading) FILTER (reading > 0), 0) * 0.25 AS forward_volume,
       coalesce(sum(-reading) FILTER (reading < 0), 0) * 0.25 AS reverse_volume
FROM area_links JOIN series USING (network_id, signal_name)
WHERE reading IS NOT NULL
GROUP BY ALL
