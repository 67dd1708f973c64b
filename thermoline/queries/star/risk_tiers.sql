SELECT leg_id, shipment_id, minutes_out_of_range,
       CASE WHEN unscoreable_reason IS NOT NULL THEN 'unscoreable' WHEN minutes_out_of_range > 120 THEN 'severe'
            WHEN minutes_out_of_range > 30 THEN 'high' WHEN minutes_out_of_range > 0 THEN 'low'
            ELSE 'none' END AS risk_tier
FROM {spoilage_risk} JOIN shipment_legs USING (leg_id)
