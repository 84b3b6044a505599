-- The rows to regress, once per ridge penalty.
-- Uses: training_sets
SELECT *, sample / 100 AS penalty FROM (SELECT *, unnest([1, 10, 100]) AS sample FROM training_sets)
