SELECT context.*, minutes_out_of_range, max_temp_deviation_c,
       ifnull(clean_readings < total_readings, false) AS has_drift_affected_readings,
       drift_flagged_readings / total_readings AS pct_readings_drift_flagged,
       if(clean_readings > 0, ifnull(minutes_out_of_range, 0) > 30, NULL) AS spoilage_risk_flag,
       planned_distance_km * emissions_factor_kg_co2_per_km AS estimated_emissions_kg
FROM {leg_context} AS context LEFT JOIN {leg_excursions} USING (leg_id) LEFT JOIN carriers USING (carrier_id)
