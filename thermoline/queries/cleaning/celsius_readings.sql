-- Each distinct raw reading with its Celsius value.
SELECT DISTINCT *,
       if(temperature_unit = 'F', round((temperature_value - 32) * 5 / 9, 2), temperature_value) AS temperature_value_c
FROM sensor_readings
