WITH strays (table_name, column_name, stray_value) AS (
    SELECT 'carriers', 'fuel_type', fuel_type FROM carriers
    WHERE fuel_type NOT IN ('diesel', 'biodiesel', 'electric', 'jet_fuel', 'marine_diesel')
    UNION ALL SELECT 'routes', 'transport_mode', transport_mode FROM routes
    WHERE transport_mode NOT IN ('truck', 'rail', 'air', 'sea')
    UNION ALL SELECT 'sensor_readings', 'temperature_unit', temperature_unit FROM sensor_readings
    WHERE temperature_unit NOT IN ('C', 'F')
    UNION ALL SELECT 'shipment_events', 'event_type', event_type FROM shipment_events
    WHERE event_type NOT IN ('picked_up', 'arrived_checkpoint', 'delivered')
)
SELECT *, count(*) AS n_rows FROM strays GROUP BY ALL
