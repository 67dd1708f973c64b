SELECT * FROM {device_drift}
