SELECT * FROM shipment_events
