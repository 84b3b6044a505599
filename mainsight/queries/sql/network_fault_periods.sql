-- Runs of quarter-hours at which most of a network's present signals are not good, or have no row.
-- Uses: quality_codes, present_signals
WITH grid AS (
    SELECT network_id, min(ts) AS first_ts,
           count(DISTINCT signal_name) FILTER (reading IS NOT NULL) AS n_present,
           unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(ts)), max(ts),
                                  INTERVAL 15 MINUTE)) AS ts
    FROM quality_codes
    GROUP BY network_id
), times AS (
    SELECT network_id, ts,
           1 - (SELECT count(*) FROM quality_codes c
                WHERE c.network_id = g.network_id AND c.ts = g.ts AND code = 1) / n_present AS share,
           EXISTS (FROM validation_rules r
                   JOIN signal_config USING (network_id, kind)
                   JOIN present_signals USING (network_id, signal_name)
                   WHERE r.network_id = g.network_id AND g.ts BETWEEN start_ts AND end_ts) AS listed
    FROM grid g
    WHERE ts >= first_ts AND n_present > 0
), runs AS (
    SELECT *, epoch(ts) - 900 * row_number() OVER (PARTITION BY network_id ORDER BY ts) AS run
    FROM times
    WHERE share > 0.5
)
SELECT network_id, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS n_times,
       count(*) FILTER (listed) AS n_listed, max(share) AS max_faulty_share
FROM runs
GROUP BY network_id, run
