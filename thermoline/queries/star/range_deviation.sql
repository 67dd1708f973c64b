SELECT reading_id, leg_id, product_id, temperature_value_c, is_drift_flagged, safe_temp_min_c, safe_temp_max_c,
       deviation_c
FROM {scored_readings}
