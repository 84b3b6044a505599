-- Box-plot statistics of the readings per hour.
-- Uses: hourly_availability, absent_signals
WITH counts AS (
    SELECT network_id, signal_name, n_readings AS n FROM hourly_availability
    UNION ALL
    SELECT network_id, signal_name, 0
    FROM absent_signals
    JOIN (SELECT DISTINCT network_id, hour_start FROM hourly_availability) USING (network_id)
), boxes AS (
    SELECT network_id, signal_name, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS q2,
           quantile_cont(n, 0.75) AS q3
    FROM counts
    GROUP BY ALL
), fenced AS (
    SELECT *, n BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM counts JOIN boxes USING (network_id, signal_name)
)
SELECT network_id, signal_name, count(*) AS n_hours, q1, q2, q3,
       min(n) FILTER (inside) AS whisker_low, max(n) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers, count(*) FILTER (n >= 60) AS n_on_target
FROM fenced
GROUP BY ALL
