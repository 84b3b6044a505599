-- The rows to regress, once for each of the four folds that they are not in.
-- Uses: training_sets
SELECT *, (ts::DATE - DATE '1970-01-01' + unnest([1, 2, 3, 4])) % 5 AS sample, 0 AS penalty
FROM training_sets
