SELECT leg_id, shipment_id, product_id, minutes_out_of_range, max_temp_deviation_c,
       coalesce(unscoreable_reason, if(max_temp_deviation_c = 0, 'stayed_in_range', 'too_short')) AS miss_reason
FROM {shipment_conditions} JOIN (SELECT leg_id, unscoreable_reason FROM {spoilage_risk}) USING (leg_id)
WHERE has_cold_chain_break AND spoilage_risk_flag IS NOT TRUE
