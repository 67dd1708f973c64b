WITH bronze (model, n_columns) AS (
    VALUES ('products', 4), ('carriers', 4), ('routes', 5), ('shipments', 5), ('shipment_legs', 9),
           ('sensor_readings', 7), ('shipment_events', 6)
)
SELECT 'bronze' AS layer, model, 'view' AS kind, n_rows, n_columns::BIGINT AS n_columns
FROM bronze JOIN {profile_volumes} ON model = table_name
UNION ALL SELECT 'silver', 'dedup_readings', 'view', count(*), 7 FROM {dedup_readings}
UNION ALL SELECT 'silver', 'normalize_units', 'view', count(*), 8 FROM {normalize_units}
UNION ALL SELECT 'silver', 'device_drift', 'view', count(*), 4 FROM {device_drift}
UNION ALL SELECT 'silver', 'flag_readings', 'view', count(*), 9 FROM {flag_readings}
UNION ALL SELECT 'silver', 'sequence_events', 'view', count(*), 7 FROM {sequence_events}
