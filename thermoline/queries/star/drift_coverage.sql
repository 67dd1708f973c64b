SELECT leg_id, has_drift_affected_readings, pct_readings_drift_flagged FROM {shipment_conditions}
