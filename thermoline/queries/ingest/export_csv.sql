-- CSV cannot tell an empty string from a null.
SELECT * REPLACE (
    nullif(reading_id, '') AS reading_id, nullif(leg_id, '') AS leg_id,
    nullif(device_id, '') AS device_id, nullif(temperature_unit, '') AS temperature_unit
)
FROM sensor_readings
