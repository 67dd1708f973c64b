WITH early_readings AS (FROM sensor_readings WHERE ifnull(ingested_at < TIMESTAMP '2024-04-01', true)),
earlier AS (
    WITH sensor_readings AS (FROM early_readings)
    SELECT leg_id, spoilage_risk_flag AS previous_risk_flag, minutes_out_of_range AS previous_minutes
    FROM {shipment_conditions}
)
SELECT leg_id, shipment_id, product_id, route_id, carrier_id, minutes_out_of_range, previous_risk_flag, previous_minutes
FROM {shipment_conditions} JOIN earlier USING (leg_id)
WHERE spoilage_risk_flag AND previous_risk_flag IS NOT TRUE
