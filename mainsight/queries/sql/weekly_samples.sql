-- The rows to regress, once for each of the seven days after their own.
-- Uses: training_sets
SELECT *, ts::DATE + unnest([1, 2, 3, 4, 5, 6, 7]) AS sample, 0 AS penalty FROM training_sets
