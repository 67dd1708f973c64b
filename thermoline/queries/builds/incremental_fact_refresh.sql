WITH early_readings AS (FROM sensor_readings WHERE ifnull(ingested_at < TIMESTAMP '2024-05-01', true)),
first_fact AS (WITH sensor_readings AS (FROM early_readings) FROM {shipment_conditions})
SELECT fact.*, first_fact.spoilage_risk_flag AS previous_risk_flag,
       fact.spoilage_risk_flag IS DISTINCT FROM first_fact.spoilage_risk_flag AS verdict_changed
FROM {shipment_conditions} AS fact JOIN first_fact USING (leg_id)
