SELECT leg_id, shipment_id, leg_sequence, device_id,
       ifnull(shipments.product_id, 'UNKNOWN') AS product_id, ifnull(shipments.route_id, 'UNKNOWN') AS route_id,
       carrier_id, ship_date, leg_start_ts, leg_end_ts, planned_distance_km, is_final_leg, has_cold_chain_break,
       shipments.product_id || shipments.route_id IS NULL AS has_missing_metadata
FROM shipment_legs JOIN shipments USING (shipment_id)
