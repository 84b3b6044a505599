-- Repeated, conflicting, invalid and late facts per channel and day.
WITH facts AS (
    SELECT *, date_diff('day', ts::DATE, date_key::DATE) AS delay,
           count(DISTINCT reading) FILTER (isfinite(reading))
               OVER (PARTITION BY signal_id, ts) AS n_values
    FROM measurements
    WHERE ts IS NOT NULL
)
SELECT signal_id, ts::DATE AS cal_day, count(*) AS n_facts, count(DISTINCT ts) AS n_times,
       count(*) FILTER (isfinite(reading) IS NOT TRUE) AS n_invalid,
       count(DISTINCT ts) FILTER (n_values > 1) AS n_conflicts,
       count(*) FILTER (delay > 0) AS n_late, max(delay)::INT AS max_delay_days
FROM facts
GROUP BY ALL
