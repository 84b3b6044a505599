-- The times at which each network has any row.
-- Uses: series
SELECT DISTINCT network_id, ts FROM series
