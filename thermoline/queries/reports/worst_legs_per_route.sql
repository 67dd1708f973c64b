SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY minutes_out_of_range DESC, leg_id) AS leg_rank,
       leg_id, shipment_id, carrier_id, product_id, minutes_out_of_range, max_temp_deviation_c
FROM {shipment_conditions}
WHERE spoilage_risk_flag
QUALIFY leg_rank <= 10
