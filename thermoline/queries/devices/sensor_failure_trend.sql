WITH points AS (
    SELECT *, date_sub('microsecond', max(reading_ts) OVER (PARTITION BY device_id), reading_ts) / 8.64e10 AS days
    FROM {midpoint_offsets}
    WHERE device_id IS NOT NULL AND reading_ts IS NOT NULL AND deviation_from_midpoint_c IS NOT NULL
)
SELECT device_id, count(*) AS readings, count(DISTINCT leg_id) AS legs_observed, max(reading_ts) AS last_reading_ts,
       if(min(days) < 0, regr_slope(deviation_from_midpoint_c, days), NULL) AS slope_c_per_day,
       avg(deviation_from_midpoint_c) - slope_c_per_day * avg(days) AS current_offset_c,
       current_offset_c + 30 * slope_c_per_day AS projected_offset_c,
       ifnull(legs_observed >= 3 AND abs(current_offset_c) < 1.5 AND abs(projected_offset_c) >= 1.5, false)
           AS is_trending
FROM points
GROUP BY device_id
