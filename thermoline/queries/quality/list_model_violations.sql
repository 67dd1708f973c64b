WITH cleaned AS MATERIALIZED {flag_readings},
drift AS MATERIALIZED {device_drift},
fact AS MATERIALIZED {shipment_conditions},
model_keys (table_name, column_name, id) AS (
    SELECT unnest(['dedup_readings', 'normalize_units', 'flag_readings']), 'reading_id', reading_id FROM cleaned
    UNION ALL SELECT 'device_drift', 'device_id', device_id FROM drift
    UNION ALL SELECT 'sequence_events', 'event_id', event_id FROM {sequence_events}
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM {dim_product}
    UNION ALL SELECT 'dim_route', 'route_id', route_id FROM {dim_route}
    UNION ALL SELECT 'dim_carrier', 'carrier_id', carrier_id FROM {dim_carrier}
    UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR FROM {dim_date}
    UNION ALL SELECT 'shipment_conditions', 'leg_id', leg_id FROM fact
)
-- Checks that the definitions of the models rule out have no branch here, so they must find nothing.
SELECT 'unique' AS check_name, table_name, column_name, id AS row_id, id AS bad_value, count(*) AS n_rows
FROM model_keys GROUP BY table_name, column_name, id HAVING count(id) > 1
UNION ALL SELECT 'not_null', table_name, column_name, id, NULL, 1 FROM model_keys WHERE id IS NULL
UNION ALL SELECT 'not_null', 'normalize_units', 'temperature_value_c', reading_id, NULL, 1
          FROM cleaned WHERE temperature_value_c IS NULL
UNION ALL SELECT 'not_null', 'device_drift', 'is_drift_flagged', device_id, NULL, 1
          FROM drift WHERE is_drift_flagged IS NULL
UNION ALL SELECT 'not_null', 'shipment_conditions', 'has_cold_chain_break', leg_id, NULL, 1
          FROM fact WHERE has_cold_chain_break IS NULL
UNION ALL SELECT 'relationship', 'shipment_conditions', 'product_id', leg_id, product_id, 1
          FROM fact ANTI JOIN {dim_product} USING (product_id)
UNION ALL SELECT 'relationship', 'shipment_conditions', 'route_id', leg_id, route_id, 1
          FROM fact ANTI JOIN {dim_route} USING (route_id)
UNION ALL SELECT 'relationship', 'shipment_conditions', 'carrier_id', leg_id, carrier_id, 1
          FROM fact ANTI JOIN {dim_carrier} USING (carrier_id) WHERE carrier_id IS NOT NULL
