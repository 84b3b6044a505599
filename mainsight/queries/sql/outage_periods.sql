-- Runs of empty hours per signal.
-- Uses: hourly_availability
WITH hours AS (
    SELECT *,
           sum(available) OVER (PARTITION BY network_id, signal_name ORDER BY hour_start) AS n_before,
           sum(available) OVER (PARTITION BY network_id, signal_name) AS n_all,
           max(available) OVER (PARTITION BY network_id, hour_start) AS network_up
    FROM hourly_availability
)
SELECT network_id, signal_name, min(hour_start) AS start_ts, max(hour_end) AS end_ts,
       count(*) AS n_hours, count(*) FILTER (network_up = 0) AS n_network_hours,
       CASE n_before WHEN 0 THEN 'leading' WHEN n_all THEN 'trailing' ELSE 'inner' END AS placement
FROM hours
WHERE available = 0
GROUP BY network_id, signal_name, n_before, n_all
