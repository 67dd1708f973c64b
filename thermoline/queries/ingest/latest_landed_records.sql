-- The last accepted version of each record, typed as a row of its table.
WITH latest AS (
    SELECT source_table, fields[1] AS row_id, max(line_id) AS line_id, count(*) AS versions,
           arg_max(fields, line_id) AS f
    FROM {parsed_landing_lines}
    WHERE status = 'accepted'
    GROUP BY ALL
)
SELECT * EXCLUDE (f),
       CASE source_table WHEN 'shipments' THEN struct_pack(
           shipment_id := f[1], product_id := f[2], route_id := f[3], carrier_id := f[4], ship_date := f[5]::DATE
       ) END AS shipment,
       CASE source_table WHEN 'shipment_legs' THEN struct_pack(
           leg_id := f[1], shipment_id := f[2], leg_sequence := f[3]::BIGINT, device_id := f[4],
           planned_distance_km := f[5]::DOUBLE, leg_start_ts := f[6]::TIMESTAMP, leg_end_ts := f[7]::TIMESTAMP,
           is_final_leg := f[8]::BOOLEAN, has_cold_chain_break := f[9]::BOOLEAN
       ) END AS leg,
       CASE source_table WHEN 'sensor_readings' THEN struct_pack(
           reading_id := f[1], leg_id := f[2], device_id := f[3], reading_ts := f[4]::TIMESTAMP,
           ingested_at := f[5]::TIMESTAMP, temperature_value := f[6]::DOUBLE, temperature_unit := f[7]
       ) END AS reading,
       CASE source_table WHEN 'shipment_events' THEN struct_pack(
           event_id := f[1], shipment_id := f[2], leg_id := f[3], event_type := f[4], event_ts := f[5]::TIMESTAMP,
           ingested_at := f[6]::TIMESTAMP
       ) END AS scan
FROM latest
