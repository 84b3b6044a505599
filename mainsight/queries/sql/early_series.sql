-- The 15-minute series of the facts booked before 4 July.
-- Uses: resampled_series
-- Reads early_facts as usable_facts
SELECT * FROM resampled_series
