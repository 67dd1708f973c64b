SELECT * FROM {shipment_conditions}
