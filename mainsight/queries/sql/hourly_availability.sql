-- Readings per signal and hour of its network.
-- Uses: hourly_counts
WITH hours AS (
    SELECT network_id,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_counts
    GROUP BY network_id
)
SELECT network_id, signal_name, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end,
       coalesce(c.n_readings, 0) AS n_readings, (c.n_readings IS NOT NULL)::INT AS available
FROM hours
JOIN (SELECT DISTINCT network_id, signal_name FROM hourly_counts) USING (network_id)
LEFT JOIN hourly_counts c USING (network_id, signal_name, hour_start)
