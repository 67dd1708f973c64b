WITH choices AS MATERIALIZED (
    SELECT route_id, carrier_id, routes.origin, routes.destination, risk_rate,
           round(distance_km * emissions_factor_kg_co2_per_km, 6) AS trip_emissions_kg
    FROM {risk_by_route_carrier} JOIN routes USING (route_id) JOIN carriers USING (carrier_id)
    WHERE risk_rate + trip_emissions_kg IS NOT NULL AND routes.origin || routes.destination IS NOT NULL
),
speeds AS (
    SELECT route_id, carrier_id,
           sum(planned_distance_km) / sum(date_sub('microsecond', leg_start_ts, leg_end_ts) / 3.6e9) AS speed_kmh
    FROM {leg_context}
    WHERE planned_distance_km IS NOT NULL AND leg_end_ts > leg_start_ts
    GROUP BY ALL
)
SELECT own.*, speed_kmh, NOT EXISTS (
    FROM choices AS other
    WHERE other.origin = own.origin AND other.destination = own.destination
        AND other.risk_rate <= own.risk_rate AND other.trip_emissions_kg <= own.trip_emissions_kg
        AND (other.risk_rate < own.risk_rate OR other.trip_emissions_kg < own.trip_emissions_kg)
) AS on_frontier
FROM choices AS own LEFT JOIN speeds USING (route_id, carrier_id)
