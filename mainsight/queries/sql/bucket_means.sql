-- The mean of the filled cells on each network's grid, for four bucket lengths.
-- Uses: interpolate_configured
WITH means AS (
    SELECT bucket_minutes, network_id, signal_name,
           time_bucket(to_minutes(bucket_minutes), ts) AS ts, count(reading) AS n_cells,
           if(min(reading) = max(reading), min(reading), avg(reading)) AS reading
    FROM (SELECT *, unnest([5, 15, 60, 1440]) AS bucket_minutes FROM interpolate_configured)
    GROUP BY 1, 2, 3, 4
), grid AS (
    SELECT bucket_minutes, network_id,
           unnest(generate_series(min(ts), max(ts), to_minutes(bucket_minutes))) AS ts
    FROM means
    GROUP BY bucket_minutes, network_id
)
SELECT bucket_minutes, network_id, signal_name, ts, coalesce(n_cells, 0) AS n_cells, reading
FROM grid
JOIN (SELECT DISTINCT network_id, signal_name FROM means) USING (network_id)
LEFT JOIN means USING (bucket_minutes, network_id, signal_name, ts)
