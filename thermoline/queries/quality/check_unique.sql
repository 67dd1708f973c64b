WITH ids (table_name, column_name, key_value) AS (
    SELECT 'products', 'product_id', product_id FROM products
    UNION ALL SELECT 'carriers', 'carrier_id', carrier_id FROM carriers
    UNION ALL SELECT 'routes', 'route_id', route_id FROM routes
    UNION ALL SELECT 'shipments', 'shipment_id', shipment_id FROM shipments
    UNION ALL SELECT 'shipment_legs', 'leg_id', leg_id FROM shipment_legs
    UNION ALL SELECT 'sensor_readings', 'reading_id', reading_id FROM sensor_readings
    UNION ALL SELECT 'shipment_events', 'event_id', event_id FROM shipment_events
)
SELECT *, count(key_value) AS n_rows FROM ids GROUP BY ALL HAVING n_rows > 1
