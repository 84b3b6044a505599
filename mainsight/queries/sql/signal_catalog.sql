-- One entry per configured signal.
-- Uses: tag_names, known_methods
WITH entries AS (
    SELECT network_id, signal_name,
           coalesce(nullif(first(interp_method ORDER BY config_id), ''), 'linear') AS interp_method,
           coalesce(bool_or(kind = 'Pressure'), false) AS is_pressure,
           coalesce(bool_or(kind = 'Flow'), false) AS is_flow,
           list_sort(list_distinct(list(source_area))) AS source_areas,
           list_sort(list_distinct(list(dest_area))) AS dest_areas
    FROM signal_config
    WHERE signal_name IS NOT NULL
    GROUP BY ALL
)
SELECT network_id, signal_name, interp_method,
       interp_method IN (FROM known_methods) AS method_known,
       is_pressure, is_flow, source_areas, dest_areas,
       (SELECT count(*) FROM tag_names t
        WHERE t.network_id = e.network_id AND t.signal_name = e.signal_name) AS n_tags
FROM entries e
