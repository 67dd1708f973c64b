WITH members AS (
    SELECT unnest(['route', 'carrier', 'product']) AS dimension,
           unnest([route_id, carrier_id, product_id]) AS member_id,
           spoilage_risk_flag AS flag, estimated_emissions_kg
    FROM {shipment_conditions}
),
rated AS (
    SELECT dimension, member_id, count(*) AS legs, count(*) FILTER (flag) AS at_risk_legs,
           count(*) - count(flag) AS unscoreable_legs, at_risk_legs / nullif(count(flag), 0) AS risk_rate,
           sum(estimated_emissions_kg) AS total_emissions_kg
    FROM members
    GROUP BY dimension, member_id
)
SELECT *, if(risk_rate IS NULL, NULL, dense_rank() OVER (PARTITION BY dimension ORDER BY risk_rate DESC NULLS LAST))
              AS risk_rank
FROM rated
