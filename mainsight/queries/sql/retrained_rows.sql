-- The training rows after archiving, marked where their fit is the new winner.
-- Uses: training_sets, best_fits
-- Reads archived_series as series
SELECT * FROM training_sets LEFT JOIN best_fits USING (point_id, station_id, regime)
