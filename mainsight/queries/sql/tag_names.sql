-- The name that the last sheet row with each tag gives it, which may be null.
SELECT network_id, tag, signal_name
FROM signal_config
WHERE tag IS NOT NULL
QUALIFY config_id = max(config_id) OVER (PARTITION BY network_id, tag)
