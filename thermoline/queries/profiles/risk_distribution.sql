SELECT spoilage_risk_flag, count(*) AS legs FROM {shipment_conditions} GROUP BY ALL
