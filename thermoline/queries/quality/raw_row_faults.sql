-- Each distinct raw row, with the reason to set it aside or null if it can stay.
WITH judged_products AS (
    SELECT product_id AS row_id, if(safe_temp_min_c + safe_temp_max_c IS NULL, 'missing_value', NULL) AS reason
    FROM products
),
judged_carriers AS (
    SELECT carrier_id AS row_id,
           if(fuel_type NOT IN ('diesel', 'biodiesel', 'electric', 'jet_fuel', 'marine_diesel'), 'stray_value', NULL)
               AS reason
    FROM carriers
),
judged_routes AS (
    SELECT route_id AS row_id, if(transport_mode NOT IN ('truck', 'rail', 'air', 'sea'), 'stray_value', NULL) AS reason
    FROM routes
),
judged_shipments AS (
    SELECT shipment_id AS row_id, CASE
        WHEN carrier_id IS NULL THEN 'missing_value'
        WHEN carrier_id NOT IN (SELECT row_id FROM judged_carriers WHERE reason IS NULL)
            OR product_id IS NOT NULL AND product_id NOT IN (SELECT row_id FROM judged_products WHERE reason IS NULL)
            OR route_id IS NOT NULL AND route_id NOT IN (SELECT row_id FROM judged_routes WHERE reason IS NULL)
            THEN 'no_parent'
    END AS reason
    FROM shipments
),
judged_legs AS (
    SELECT leg_id AS row_id, CASE
        WHEN shipment_id IS NULL OR device_id IS NULL OR has_cold_chain_break IS NULL THEN 'missing_value'
        WHEN shipment_id NOT IN (SELECT row_id FROM judged_shipments WHERE reason IS NULL) THEN 'no_parent'
    END AS reason
    FROM shipment_legs
)
SELECT 'products' AS table_name, * FROM judged_products
UNION ALL SELECT 'carriers', * FROM judged_carriers
UNION ALL SELECT 'routes', * FROM judged_routes
UNION ALL SELECT 'shipments', * FROM judged_shipments
UNION ALL SELECT 'shipment_legs', * FROM judged_legs
UNION ALL SELECT DISTINCT 'sensor_readings', reading_id, CASE
    WHEN leg_id IS NULL OR device_id IS NULL OR temperature_value IS NULL THEN 'missing_value'
    WHEN temperature_unit NOT IN ('C', 'F') THEN 'stray_value'
    WHEN leg_id NOT IN (SELECT row_id FROM judged_legs WHERE reason IS NULL) THEN 'no_parent'
END FROM sensor_readings
UNION ALL SELECT DISTINCT 'shipment_events', event_id, CASE
    WHEN shipment_id IS NULL OR leg_id IS NULL THEN 'missing_value'
    WHEN event_type NOT IN ('picked_up', 'arrived_checkpoint', 'delivered') THEN 'stray_value'
    WHEN shipment_id NOT IN (SELECT row_id FROM judged_shipments WHERE reason IS NULL)
        OR leg_id NOT IN (SELECT row_id FROM judged_legs WHERE reason IS NULL) THEN 'no_parent'
END FROM shipment_events
