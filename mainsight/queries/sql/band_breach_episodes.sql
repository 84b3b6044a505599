-- Runs of rows on one side outside the band.
-- Uses: band_sides
WITH runs AS (
    SELECT *, epoch_us(ts) - 900000000 * row_number() OVER (
                  PARTITION BY point_id, side, epoch_us(ts) % 900000000 ORDER BY ts) AS run
    FROM band_sides
    WHERE side IS NOT NULL
)
SELECT point_id, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, side,
       count(*) AS n_rows, max(excess) AS max_excess, avg(excess) AS mean_excess
FROM runs
GROUP BY point_id, side, run
