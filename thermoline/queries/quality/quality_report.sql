-- Assertions that the definitions of the models rule out have no branch here, so they must count no failure.
WITH violations (check_name, table_name, column_name) AS (
    SELECT 'unique', table_name, column_name FROM {check_unique}
    UNION ALL SELECT 'not_null', table_name, column_name FROM {check_not_null}
    UNION ALL SELECT 'accepted_values', table_name, column_name FROM {check_accepted_values}
    UNION ALL SELECT 'relationship', table_name, column_name FROM {check_relationship}
    UNION ALL SELECT check_name, table_name, column_name FROM {list_model_violations}
    UNION ALL SELECT 'metadata_resolution', 'shipment_conditions', NULL FROM {leg_context}
              WHERE carrier_id IS NULL OR has_missing_metadata <> list_contains([product_id, route_id], 'UNKNOWN')
),
suite (table_name, id, required, listed, links, assertions) AS (
    VALUES
        ('products', 'product_id', ['safe_temp_min_c', 'safe_temp_max_c'], [], [], []),
        ('carriers', 'carrier_id', [], ['fuel_type'], [], []),
        ('routes', 'route_id', [], ['transport_mode'], [], []),
        ('shipments', 'shipment_id', ['carrier_id'], [], ['product_id', 'route_id', 'carrier_id'], []),
        ('shipment_legs', 'leg_id', ['shipment_id', 'device_id'], [], ['shipment_id'], []),
        ('sensor_readings', 'reading_id', ['leg_id'], ['temperature_unit'], ['leg_id'], []),
        ('shipment_events', 'event_id', ['shipment_id', 'leg_id'], ['event_type'], ['shipment_id', 'leg_id'], []),
        ('dedup_readings', 'reading_id', [], [], [], ['reading_spacing']),
        ('normalize_units', 'reading_id', ['temperature_value_c'], [], [], ['unit_conversion']),
        ('device_drift', 'device_id', ['is_drift_flagged'], [], [], []),
        ('flag_readings', 'reading_id', ['is_drift_flagged'], [], [], []),
        ('sequence_events', 'event_id', ['event_sequence'], [], [], ['row_parity']),
        ('dim_product', 'product_id', [], [], [], []),
        ('dim_route', 'route_id', [], [], [], []),
        ('dim_carrier', 'carrier_id', [], [], [], []),
        ('dim_date', 'date_day', [], [], [], []),
        ('shipment_conditions', 'leg_id',
            ['has_cold_chain_break', 'has_missing_metadata', 'has_drift_affected_readings'],
            [], ['shipment_id', 'product_id', 'route_id', 'carrier_id'], ['unscoreable_legs', 'metadata_resolution'])
),
checks (check_name, table_name, column_name) AS (
    SELECT 'unique', table_name, id FROM suite
    UNION ALL SELECT 'not_null', table_name, unnest([id] || required) FROM suite
    UNION ALL SELECT 'accepted_values', table_name, unnest(listed) FROM suite
    UNION ALL SELECT 'relationship', table_name, unnest(links) FROM suite
    UNION ALL SELECT unnest(assertions), table_name, NULL FROM suite
)
SELECT check_name, table_name, column_name, count(*) - 1 AS failures, count(*) = 1 AS passed
FROM (FROM checks UNION ALL FROM violations)
GROUP BY check_name, table_name, column_name
