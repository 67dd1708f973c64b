SELECT shipment_id, product_id, route_id, carrier_id, ship_date, count(*) AS legs,
       count(*) FILTER (spoilage_risk_flag) AS at_risk_legs, count(*) - count(spoilage_risk_flag) AS unscoreable_legs,
       sum(minutes_out_of_range)::BIGINT AS minutes_out_of_range, max(max_temp_deviation_c) AS max_temp_deviation_c,
       sum(estimated_emissions_kg) AS estimated_emissions_kg,
       CASE WHEN at_risk_legs > 0 THEN true WHEN unscoreable_legs = 0 THEN false END AS shipment_risk_flag,
       first(leg_id ORDER BY leg_sequence NULLS LAST, leg_id) FILTER (spoilage_risk_flag) AS first_risk_leg_id
FROM {shipment_conditions}
GROUP BY shipment_id, product_id, route_id, carrier_id, ship_date
