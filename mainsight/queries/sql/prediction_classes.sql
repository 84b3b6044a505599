-- Each prediction's rank, class and deviation.
-- Uses: predicted_pressure
SELECT point_id, ts, predicted,
       row_number() OVER (PARTITION BY point_id ORDER BY predicted, ts) AS prediction_rank,
       ((prediction_rank - 1) // ((count(*) OVER (PARTITION BY point_id) + 4) // 5))::INT AS class_id,
       (predicted - measured) / nullif(predicted, 0) AS deviation_factor
FROM predicted_pressure
WHERE predicted IS NOT NULL
