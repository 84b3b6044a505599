-- Every candidate model.
-- Uses: routes
SELECT point_id, station_id, regime, network_id,
       point_name || '-' || station_name || '-' || regime AS fit_name,
       [balance_signal] || station_meters || if(regime = 'Flow', [point_meter], []) AS features
FROM (SELECT *, unnest(['Flow', 'ZeroFlow', 'NoFlow']) AS regime FROM routes)
WHERE point_meter IS NOT NULL OR regime = 'NoFlow'
