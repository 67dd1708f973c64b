-- Offsets are summed as whole millionths, so that limits and rounding ties are met exactly.
WITH totals AS (
    SELECT device_id, count(DISTINCT leg_id) AS legs_observed,
           nullif(count(deviation_from_midpoint_c), 0) AS n, sum((deviation_from_midpoint_c * 1e6)::HUGEINT) AS total
    FROM {midpoint_offsets}
    GROUP BY ALL
)
SELECT device_id, legs_observed,
       sign(total) * ((abs(total) + 5000 * n) // (10000 * n)) / 100 AS avg_deviation_c,
       if(legs_observed < 3, false, abs(total) >= 1500000 * n) AS is_drift_flagged
FROM totals
