-- The history after the fresh series is archived, rounded so that equal means compare equal.
-- Uses: history_upsert
SELECT network_id, signal_name, ts, round(reading + 1e-12, 10) AS reading FROM history_upsert
