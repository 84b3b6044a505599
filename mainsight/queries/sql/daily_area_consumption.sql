-- Daily volume, peak and night flow per area.
-- Uses: flow_balance, complete_times
WITH times AS (
    SELECT *, max(consumption) OVER (PARTITION BY area_id, ts::DATE) AS peak_flow
    FROM flow_balance JOIN complete_times USING (network_id, ts)
), daily AS (
    SELECT area_id, ts::DATE AS cal_day, count(*) AS n_times, sum(consumption) * 0.25 AS volume,
           peak_flow, min(ts) FILTER (peak_flow - consumption <= 1e-9) AS peak_ts,
           min(consumption) FILTER (hour(ts) IN (2, 3)) AS night_flow
    FROM times
    GROUP BY ALL
), risen AS (
    SELECT *, night_flow - avg(night_flow) OVER (
                  PARTITION BY area_id ORDER BY cal_day
                  RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS rise
    FROM daily
)
SELECT * EXCLUDE (rise), if(abs(rise) <= 1e-9, 0, rise) AS night_rise FROM risen
