-- The error of estimating each reading from its neighbours, by five methods.
-- Uses: timeline_cells
WITH known AS (
    SELECT *, {'n': row_no, 't': epoch_us(ts), 'v': reading} AS x
    FROM timeline_cells
    WHERE reading IS NOT NULL
), linked AS (
    SELECT *, lag(x) OVER w AS a, lead(x) OVER w AS b
    FROM known
    WINDOW w AS (PARTITION BY network_id, signal_name ORDER BY ts)
), errors AS (
    SELECT network_id, signal_name,
           unnest(['linear', 'time', 'pad', 'bfill', 'nearest']) AS interp_method,
           abs(x.v - unnest([a.v + (b.v - a.v) * (x.n - a.n) / (b.n - a.n),
                             a.v + (b.v - a.v) * (x.t - a.t) / (b.t - a.t),
                             a.v, b.v, if(x.t - a.t <= b.t - x.t, a.v, b.v)])) AS miss
    FROM linked
    WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT network_id, signal_name, interp_method, count(*) AS n_tested, avg(miss) AS mae,
       sqrt(avg(miss * miss)) AS rmse, max(miss) AS max_error
FROM errors
GROUP BY ALL
