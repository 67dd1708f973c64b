SELECT grouping(route_id, carrier_id, product_id, ship_month) AS rolled_up,
       route_id, carrier_id, product_id, ship_month,
       count(DISTINCT shipment_id) AS shipments, count(*) AS legs, count(*) FILTER (spoilage_risk_flag) AS at_risk_legs,
       count(*) - count(spoilage_risk_flag) AS unscoreable_legs,
       at_risk_legs / nullif(count(spoilage_risk_flag), 0) AS risk_rate,
       sum(estimated_emissions_kg) AS total_emissions_kg
FROM (SELECT *, date_trunc('month', ship_date)::DATE AS ship_month FROM {shipment_conditions})
GROUP BY CUBE (route_id, carrier_id, product_id, ship_month)
HAVING count(*) > 0
