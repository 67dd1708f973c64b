WITH offsets AS MATERIALIZED (
    SELECT device_id, leg_id, reading_ts::DATE AS taken_on, (deviation_from_midpoint_c * 1e6)::HUGEINT AS millionths
    FROM {midpoint_offsets}
),
totals AS (
    SELECT device_id, as_of_date, count(DISTINCT leg_id) AS legs_observed, nullif(count(millionths), 0) AS n,
           sum(millionths) AS total, ifnull(legs_observed >= 3 AND abs(total) >= 1500000 * n, false) AS is_drift_flagged
    FROM (SELECT DISTINCT device_id, taken_on AS as_of_date FROM offsets) JOIN offsets USING (device_id)
    WHERE taken_on <= as_of_date
    GROUP BY device_id, as_of_date
)
SELECT device_id, as_of_date, legs_observed,
       sign(total) * ((abs(total) + 5000 * n) // (10000 * n)) / 100 AS avg_deviation_c, is_drift_flagged,
       is_drift_flagged <> lag(is_drift_flagged, 1, false) OVER (PARTITION BY device_id ORDER BY as_of_date)
           AS verdict_changed
FROM totals
