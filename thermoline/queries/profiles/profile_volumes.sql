SELECT 'products' AS table_name, count(*) AS n_rows FROM products
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'shipment_legs', count(*) FROM shipment_legs
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'shipment_events', count(*) FROM shipment_events
