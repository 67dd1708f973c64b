SELECT shipment_id, route_id, carrier_id, shipment_risk_flag, declared_value_cents,
       if(NOT shipment_risk_flag, 0, shipment_risk_flag::BIGINT * declared_value_cents) AS estimated_loss_cents,
       estimated_emissions_kg
FROM {shipment_risk_summary} LEFT JOIN shipment_values USING (shipment_id)
