SELECT route_id, transport_mode, count(DISTINCT shipment_id) AS shipments, count(*) AS legs,
       count(*) FILTER (spoilage_risk_flag) AS at_risk_legs, count(*) - count(spoilage_risk_flag) AS unscoreable_legs,
       at_risk_legs / nullif(count(spoilage_risk_flag), 0) AS risk_rate,
       sum(estimated_emissions_kg) AS total_emissions_kg,
       total_emissions_kg / count(DISTINCT shipment_id) FILTER (estimated_emissions_kg IS NOT NULL)
           AS emissions_kg_per_shipment,
       total_emissions_kg / nullif(sum(planned_distance_km) FILTER (estimated_emissions_kg IS NOT NULL), 0)
           AS emissions_kg_per_km
FROM {shipment_conditions} LEFT JOIN routes USING (route_id)
GROUP BY route_id, transport_mode
