-- The rows to regress, as one `sample` per fit, without a penalty.
-- Uses: training_sets
SELECT *, 0 AS sample, 0 AS penalty FROM training_sets
