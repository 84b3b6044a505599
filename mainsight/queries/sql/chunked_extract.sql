-- Control totals per two-day chunk and network.
-- Uses: configured_facts
SELECT time_bucket(INTERVAL 2 DAY, date_key::DATE, DATE '2022-07-01') AS chunk_start, network_id,
       count(*) AS n_facts, count(reading) AS n_valid,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(reading) AS reading_sum
FROM configured_facts
GROUP BY ALL
