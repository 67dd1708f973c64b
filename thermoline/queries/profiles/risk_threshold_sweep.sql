WITH thresholds AS (SELECT unnest([0, 15, 30, 45, 60, 90, 120, 240])::BIGINT AS threshold_minutes),
judged AS (
    SELECT *, ifnull(minutes_out_of_range > threshold_minutes, false) AS flagged
    FROM thresholds LEFT JOIN {shipment_conditions} ON spoilage_risk_flag IS NOT NULL
)
SELECT threshold_minutes, count(leg_id) AS scoreable_legs, count(*) FILTER (flagged) AS at_risk_legs,
       count(*) FILTER (flagged AND has_cold_chain_break) AS true_positives,
       count(*) FILTER (flagged AND NOT has_cold_chain_break) AS false_positives,
       count(*) FILTER (NOT flagged AND has_cold_chain_break) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM judged
GROUP BY threshold_minutes
