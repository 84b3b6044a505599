-- One reading per signal and instant.
-- Uses: raw_readings_merge
SELECT network_id, signal_name, ts, reading, n_facts FROM raw_readings_merge
