SELECT 'shipments' AS table_name, 'product_id' AS column_name, 'products' AS parent_table,
       shipment_id AS row_id, product_id AS missing_key
FROM shipments ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL SELECT 'shipments', 'route_id', 'routes', shipment_id, route_id
FROM shipments ANTI JOIN routes USING (route_id) WHERE route_id IS NOT NULL
UNION ALL SELECT 'shipments', 'carrier_id', 'carriers', shipment_id, carrier_id
FROM shipments ANTI JOIN carriers USING (carrier_id) WHERE carrier_id IS NOT NULL
UNION ALL SELECT 'shipment_legs', 'shipment_id', 'shipments', leg_id, shipment_id
FROM shipment_legs ANTI JOIN shipments USING (shipment_id) WHERE shipment_id IS NOT NULL
UNION ALL SELECT 'sensor_readings', 'leg_id', 'shipment_legs', reading_id, leg_id
FROM sensor_readings ANTI JOIN shipment_legs USING (leg_id) WHERE leg_id IS NOT NULL
UNION ALL SELECT 'shipment_events', 'shipment_id', 'shipments', event_id, shipment_id
FROM shipment_events ANTI JOIN shipments USING (shipment_id) WHERE shipment_id IS NOT NULL
UNION ALL SELECT 'shipment_events', 'leg_id', 'shipment_legs', event_id, leg_id
FROM shipment_events ANTI JOIN shipment_legs USING (leg_id) WHERE leg_id IS NOT NULL
