SELECT line_id, file_name, fields[1] AS reading_id, fields[2] AS leg_id, fields[3] AS device_id,
       fields[4]::TIMESTAMP AS reading_ts, fields[5]::TIMESTAMP AS ingested_at,
       fields[6]::DOUBLE AS temperature_value, fields[7] AS temperature_unit
FROM {parsed_landing_lines}
WHERE source_table = 'sensor_readings' AND status = 'accepted'
