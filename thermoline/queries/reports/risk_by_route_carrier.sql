WITH rated AS (
    SELECT route_id, carrier_id, count(*) AS legs, count(*) FILTER (spoilage_risk_flag) AS at_risk_legs,
           count(*) - count(spoilage_risk_flag) AS unscoreable_legs,
           at_risk_legs / nullif(count(spoilage_risk_flag), 0) AS risk_rate
    FROM {shipment_conditions}
    GROUP BY route_id, carrier_id
)
SELECT route_id, carrier_id, origin, destination, transport_mode, carrier_name, legs, at_risk_legs, unscoreable_legs,
       risk_rate, if(risk_rate IS NULL, NULL, dense_rank() OVER (ORDER BY risk_rate DESC NULLS LAST)) AS risk_rank
FROM rated LEFT JOIN routes USING (route_id) LEFT JOIN carriers USING (carrier_id)
