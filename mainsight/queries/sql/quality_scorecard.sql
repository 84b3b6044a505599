-- Codes counted per signal and day.
-- Uses: quality_codes
WITH daily AS (
    SELECT network_id, signal_name, ts::DATE AS cal_day, count(*) AS n_cells,
           count(*) FILTER (code = 1) AS n_good, count(*) FILTER (code = 2) AS n_above,
           count(*) FILTER (code = 3) AS n_below, count(*) FILTER (code = 4) AS n_constant,
           count(*) FILTER (code = 7) AS n_missing
    FROM quality_codes
    GROUP BY ALL
)
SELECT *, n_good / n_cells AS good_share,
       (rank() OVER (PARTITION BY network_id, cal_day ORDER BY n_cells - n_good DESC))::INT
           AS fault_rank
FROM daily
