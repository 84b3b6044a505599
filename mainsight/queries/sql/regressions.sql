-- The penalised least-squares model of each fit and sample. Conjugate gradients started from zero
-- on the standardised normal equations end in the shortest of the best models.
-- Uses: own_samples
WITH RECURSIVE cells AS (
    SELECT (point_id, station_id, regime, sample) AS id, ts, penalty, pressure_drop,
           generate_subscripts(squared_flows, 1) AS i, unnest(squared_flows) AS x
    FROM own_samples
), scales AS (
    SELECT id, i, count(*) AS n_rows, favg(x) AS mean, favg(pressure_drop) AS mean_drop,
           if(stddev_pop(x) > 1e-9 * favg(x), 1 / stddev_pop(x), 0) AS per_unit
    FROM cells
    GROUP BY id, i
), standard AS (
    SELECT id, ts, i, penalty, (x - mean) * per_unit AS z, pressure_drop - mean_drop AS y
    FROM cells JOIN scales USING (id, i)
), products AS (
    SELECT id, a.i, b.i AS j, favg(a.z * b.z) + if(a.i = b.i, max(a.penalty), 0) AS zz,
           favg(a.z * a.y) AS zy
    FROM standard a JOIN standard b USING (id, ts)
    GROUP BY id, a.i, b.i
), equations AS (
    SELECT id, list(line ORDER BY i) AS matrix, list(zy ORDER BY i) AS target
    FROM (SELECT id, i, list(zz ORDER BY j) AS line, max(zy) AS zy FROM products GROUP BY id, i)
    GROUP BY id
), steps AS (
    SELECT id, matrix, 0 AS step, [0 * t FOR t IN target] AS beta, target AS r, target AS p,
           1e-27 * list_dot_product(target, target) + 1e-40 AS negligible
    FROM equations
    UNION ALL
    SELECT id, matrix, step + 1, [b + alpha * p[i] FOR b, i IN beta], next_r,
           [v + list_dot_product(next_r, next_r) / rr * p[i] FOR v, i IN next_r], negligible
    FROM (SELECT *, [v - alpha * q[i] FOR v, i IN r] AS next_r
          FROM (SELECT *, rr / list_dot_product(p, q) AS alpha
                FROM (SELECT *, list_dot_product(r, r) AS rr,
                             [list_dot_product(line, p) FOR line IN matrix] AS q
                      FROM steps)
                WHERE step < 100 AND rr > negligible
                  AND list_dot_product(p, q) > 1e-12 * list_dot_product(p, p)))
), slopes AS (
    SELECT *, beta[i] * per_unit AS slope
    FROM (SELECT id, arg_max(beta, step) AS beta FROM steps GROUP BY id) JOIN scales USING (id)
)
SELECT id[1] AS point_id, id[2] AS station_id, id[3] AS regime, id[4] AS sample,
       max(n_rows) AS n_rows, max(mean_drop) - sum(slope * mean ORDER BY i) AS intercept,
       list(slope ORDER BY i) AS coefficients
FROM slopes
GROUP BY id
