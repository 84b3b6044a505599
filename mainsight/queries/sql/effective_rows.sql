-- The signal sheet with the rows that take effect marked.
SELECT c.*,
       tag IS NOT NULL AND NOT EXISTS (
           FROM signal_config o
           WHERE o.network_id = c.network_id AND o.tag = c.tag AND o.config_id > c.config_id
       ) AS maps_tag,
       signal_name IS NOT NULL AND NOT EXISTS (
           FROM signal_config o
           WHERE o.network_id = c.network_id AND o.signal_name = c.signal_name
             AND o.config_id < c.config_id
       ) AS sets_method
FROM signal_config c
