SELECT * FROM shipment_legs
