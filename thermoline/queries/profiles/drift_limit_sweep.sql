WITH biases AS (
    SELECT device_id, abs(sum((deviation_from_midpoint_c * 1e6)::HUGEINT)) / count(deviation_from_midpoint_c) AS bias
    FROM {midpoint_offsets}
    GROUP BY device_id
    HAVING count(DISTINCT leg_id) >= 3
),
tried AS (
    SELECT leg_id, if(deviation_c > 0, greatest(minutes, 0), 0) AS exposure, ifnull(bias, 0) AS bias,
           unnest([0.5, 1, 1.5, 2, 3, 4])::DOUBLE AS drift_limit_c
    FROM {scored_readings} LEFT JOIN biases USING (device_id)
    -- Every leg is judged, with or without readings.
    UNION ALL SELECT leg_id, NULL, NULL, unnest([0.5, 1, 1.5, 2, 3, 4])::DOUBLE FROM {leg_context}
),
judged AS (
    SELECT drift_limit_c, leg_id, sum(exposure) FILTER (bias < drift_limit_c * 1e6) > 30 AS at_risk
    FROM tried
    GROUP BY drift_limit_c, leg_id
)
SELECT drift_limit_c, count(*) - count(at_risk) AS unscoreable_legs, count(*) FILTER (at_risk) AS at_risk_legs,
       count(*) FILTER (at_risk AND has_cold_chain_break) AS true_positives,
       count(*) FILTER (at_risk AND NOT has_cold_chain_break) AS false_positives
FROM judged JOIN shipment_legs USING (leg_id)
GROUP BY drift_limit_c
