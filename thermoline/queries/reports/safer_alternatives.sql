WITH pairs AS MATERIALIZED (
    SELECT route_id, carrier_id, risk_rate, emissions_factor_kg_co2_per_km AS factor
    FROM {risk_by_route_carrier} JOIN carriers USING (carrier_id) SEMI JOIN routes USING (route_id)
    WHERE risk_rate IS NOT NULL
)
SELECT own.route_id, own.carrier_id, own.risk_rate, other.carrier_id AS alternative_carrier_id,
       other.risk_rate AS alternative_risk_rate, other.factor - own.factor AS extra_kg_per_km
FROM pairs AS own LEFT JOIN pairs AS other ON other.route_id = own.route_id AND other.risk_rate < own.risk_rate
QUALIFY 1 = row_number() OVER (
    PARTITION BY own.route_id, own.carrier_id ORDER BY other.risk_rate, other.factor NULLS LAST, other.carrier_id
)
