SELECT *,
       coalesce(device_id IN (SELECT device_id FROM {device_drift} WHERE is_drift_flagged), false) AS is_drift_flagged
FROM {normalize_units}
