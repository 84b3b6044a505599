-- The history with the fresh series merged into it.
-- Uses: resampled_series
SELECT network_id, signal_name, ts,
       coalesce(f.reading, if(isfinite(h.reading), h.reading, NULL)) AS reading,
       CASE WHEN h.ts IS NULL THEN 'inserted' WHEN f.reading IS NOT NULL THEN 'replaced'
            ELSE 'kept' END AS change_kind
FROM series_history h FULL JOIN resampled_series f USING (network_id, signal_name, ts)
