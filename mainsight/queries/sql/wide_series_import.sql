-- The history with the mean of all wide extracts' cells merged into it.
-- Uses: series
WITH accepted AS (
    SELECT * FROM wide_rows JOIN wide_extracts USING (extract_id)
    WHERE ts IS NOT NULL AND len(readings) = len(column_names)
), names AS (
    SELECT DISTINCT network_id, unnest(column_names) AS signal_name FROM accepted
), cells AS (
    SELECT network_id, signal_name, ts, readings[list_position(column_names, signal_name)] AS value
    FROM accepted JOIN names USING (network_id)
    WHERE signal_name IS NOT NULL
), means AS (
    SELECT network_id, signal_name, ts, count(*) AS n, avg(value) FILTER (isfinite(value)) AS mean
    FROM cells
    GROUP BY ALL
)
SELECT network_id, signal_name, ts, coalesce(mean, s.reading) AS reading, coalesce(n, 0) AS n_cells,
       CASE WHEN s.ts IS NULL THEN 'inserted' WHEN mean IS NOT NULL THEN 'replaced'
            ELSE 'kept' END AS change_kind
FROM series s FULL JOIN means USING (network_id, signal_name, ts)
