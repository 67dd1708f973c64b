WITH reasoned AS (
    SELECT *, CASE WHEN pct_readings_drift_flagged IS NULL THEN 'no_readings'
                   WHEN pct_readings_drift_flagged = 1 THEN 'all_drifted'
                   WHEN safe_temp_min_c + safe_temp_max_c IS NULL THEN 'unknown_range' END AS unscoreable_reason
    FROM {shipment_conditions} LEFT JOIN products USING (product_id)
)
SELECT leg_id, product_id, minutes_out_of_range,
       if(unscoreable_reason IS NULL, spoilage_risk_flag, NULL) AS spoilage_risk_flag, unscoreable_reason
FROM reasoned
