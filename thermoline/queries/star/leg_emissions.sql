SELECT leg_id, carrier_id, planned_distance_km, estimated_emissions_kg FROM {shipment_conditions}
