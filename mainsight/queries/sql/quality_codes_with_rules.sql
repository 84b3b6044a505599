-- The codes with untrusted periods on top.
-- Uses: quality_codes
WITH kinds AS (
    SELECT DISTINCT network_id, kind
    FROM signal_config JOIN series USING (network_id, signal_name)
    WHERE reading IS NOT NULL
)
SELECT network_id, signal_name, ts, c.code AS base_code,
       if(EXISTS (FROM validation_rules r JOIN kinds USING (network_id, kind)
                  WHERE r.network_id = c.network_id AND c.ts BETWEEN start_ts AND end_ts),
          6, c.code) AS code
FROM quality_codes c
