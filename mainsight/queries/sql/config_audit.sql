-- One row per sheet row and problem.
-- Uses: effective_rows, known_methods
WITH sheet AS (
    SELECT c.*,
           (SELECT list(tag) FROM signals s WHERE s.network_id = c.network_id) AS tags,
           (SELECT list(area_name) FROM areas a WHERE a.network_id = c.network_id) AS area_names
    FROM effective_rows c
), checked AS (
    SELECT config_id, network_id, unnest([
        if(tag IS NULL OR signal_name IS NULL, 'blank', NULL),
        if(tag IS NOT NULL AND NOT maps_tag, 'tag_overridden', NULL),
        if(signal_name IS NOT NULL AND NOT sets_method, 'name_repeated', NULL),
        if(NOT list_contains(coalesce(tags, []), tag), 'unknown_tag', NULL),
        if(NOT list_contains(coalesce(area_names, []), source_area)
           OR NOT list_contains(coalesce(area_names, []), dest_area), 'unknown_area', NULL),
        if(source_area = dest_area, 'self_loop', NULL),
        if(coalesce(source_area, dest_area) IS NOT NULL AND kind IS DISTINCT FROM 'Flow',
           'link_not_flow', NULL),
        if(interp_method <> '' AND interp_method NOT IN (FROM known_methods),
           'unknown_method', NULL)
    ]) AS problem
    FROM sheet
)
SELECT config_id, problem, network_id FROM checked WHERE problem IS NOT NULL
