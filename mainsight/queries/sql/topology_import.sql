-- Each point's status, stations and unconfigured signals.
WITH needs AS (
    SELECT point_id, area_id, unnest([pressure_signal, nullif(flow_signal, '')]) AS signal_name
    FROM pressure_points
    UNION
    SELECT point_id, area_id, unnest(list_append(s.flow_signals, s.pressure_signal))
    FROM pressure_points JOIN stations s USING (area_id)
), unconfigured AS (
    SELECT point_id, count(signal_name) AS n
    FROM needs JOIN areas USING (area_id) ANTI JOIN signal_config USING (network_id, signal_name)
    GROUP BY ALL
), supplied AS (
    SELECT area_id, network_id, count(station_id) AS n_stations
    FROM areas LEFT JOIN stations USING (area_id)
    GROUP BY ALL
)
SELECT point_id, network_id,
       CASE WHEN network_id IS NULL THEN 'no_area' WHEN n_stations = 0 THEN 'no_stations'
            ELSE 'ok' END AS status,
       coalesce(flow_signal, '') <> '' AS metered, n_stations,
       if(network_id IS NULL, NULL, coalesce(n, 0)) AS n_unconfigured
FROM pressure_points LEFT JOIN supplied USING (area_id) LEFT JOIN unconfigured USING (point_id)
