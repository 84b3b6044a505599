-- Configured signals without readings, and why.
-- Uses: signal_catalog, raw_readings
SELECT network_id, signal_name,
       CASE WHEN n_tags = 0 THEN 'no_tag'
            WHEN NOT EXISTS (
                FROM tag_names t JOIN signals USING (network_id, tag)
                WHERE t.network_id = c.network_id AND t.signal_name = c.signal_name
            ) THEN 'unknown_tag'
            ELSE 'no_usable_facts' END AS cause
FROM signal_catalog c ANTI JOIN raw_readings USING (network_id, signal_name)
