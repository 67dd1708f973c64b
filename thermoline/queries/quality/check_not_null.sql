WITH required (table_name, column_name, row_id, is_null) AS (
    SELECT 'products', 'product_id', product_id, product_id IS NULL FROM products
    UNION ALL SELECT 'products', 'safe_temp_min_c', product_id, safe_temp_min_c IS NULL FROM products
    UNION ALL SELECT 'products', 'safe_temp_max_c', product_id, safe_temp_max_c IS NULL FROM products
    UNION ALL SELECT 'carriers', 'carrier_id', carrier_id, carrier_id IS NULL FROM carriers
    UNION ALL SELECT 'routes', 'route_id', route_id, route_id IS NULL FROM routes
    UNION ALL SELECT 'shipments', 'shipment_id', shipment_id, shipment_id IS NULL FROM shipments
    UNION ALL SELECT 'shipments', 'carrier_id', shipment_id, carrier_id IS NULL FROM shipments
    UNION ALL SELECT 'shipment_legs', 'leg_id', leg_id, leg_id IS NULL FROM shipment_legs
    UNION ALL SELECT 'shipment_legs', 'shipment_id', leg_id, shipment_id IS NULL FROM shipment_legs
    UNION ALL SELECT 'shipment_legs', 'device_id', leg_id, device_id IS NULL FROM shipment_legs
    UNION ALL SELECT 'sensor_readings', 'reading_id', reading_id, reading_id IS NULL FROM sensor_readings
    UNION ALL SELECT 'sensor_readings', 'leg_id', reading_id, leg_id IS NULL FROM sensor_readings
    UNION ALL SELECT 'shipment_events', 'event_id', event_id, event_id IS NULL FROM shipment_events
    UNION ALL SELECT 'shipment_events', 'shipment_id', event_id, shipment_id IS NULL FROM shipment_events
    UNION ALL SELECT 'shipment_events', 'leg_id', event_id, leg_id IS NULL FROM shipment_events
)
SELECT table_name, column_name, row_id FROM required WHERE is_null
