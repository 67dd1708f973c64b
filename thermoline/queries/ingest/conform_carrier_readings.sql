WITH translated AS (
    SELECT DISTINCT message_id,
           (SELECT min(leg_id) FROM shipment_legs
            WHERE leg_sequence = stage_no AND shipment_id = translate(
                trim(consignment_ref, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS leg_id,
           logger_serial AS device_id,
           epoch_ms(if(measured_epoch_ms BETWEEN 0 AND 253402300799999, measured_epoch_ms, NULL)) AS reading_ts,
           received_at AS ingested_at,
           CASE translate(trim(temp_scale, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               WHEN 'celsius' THEN temp_tenths * 10
               WHEN 'fahrenheit' THEN round((temp_tenths - 320) * 50 / 9)
               WHEN 'kelvin' THEN temp_tenths * 10 - 27315
           END / 100 AS temperature_value_c
    FROM carrier_readings
)
SELECT *, CASE WHEN leg_id IS NULL THEN 'no_leg' WHEN reading_ts IS NULL THEN 'no_time'
               WHEN temperature_value_c IS NULL THEN 'no_temperature' ELSE 'accepted' END AS status
FROM translated
