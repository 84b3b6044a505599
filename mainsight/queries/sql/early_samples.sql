-- The rows to regress when the times from 27 June on are held out.
-- Uses: training_sets
SELECT *, 0 AS sample, 0 AS penalty FROM training_sets WHERE ts < TIMESTAMP '2022-06-27'
