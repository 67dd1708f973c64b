WITH midpoints AS (
    SELECT leg_id, (safe_temp_min_c + safe_temp_max_c) / 2 AS midpoint
    FROM products JOIN shipments USING (product_id) JOIN shipment_legs USING (shipment_id)
)
SELECT reading_id, device_id, leg_id, reading_ts, temperature_value_c - midpoint AS deviation_from_midpoint_c
FROM {normalize_units} JOIN midpoints USING (leg_id)
