WITH kept AS MATERIALIZED (SELECT * FROM {raw_row_faults} WHERE reason IS NULL),
kept_products AS (FROM products SEMI JOIN kept ON table_name = 'products' AND row_id = product_id),
kept_carriers AS (FROM carriers SEMI JOIN kept ON table_name = 'carriers' AND row_id = carrier_id),
kept_routes AS (FROM routes SEMI JOIN kept ON table_name = 'routes' AND row_id = route_id),
kept_shipments AS (FROM shipments SEMI JOIN kept ON table_name = 'shipments' AND row_id = shipment_id),
kept_legs AS (FROM shipment_legs SEMI JOIN kept ON table_name = 'shipment_legs' AND row_id = leg_id),
kept_readings AS (FROM sensor_readings SEMI JOIN kept ON table_name = 'sensor_readings' AND row_id = reading_id),
kept_events AS (FROM shipment_events SEMI JOIN kept ON table_name = 'shipment_events' AND row_id = event_id),
first_build AS (
    WITH products AS (FROM kept_products), carriers AS (FROM kept_carriers), routes AS (FROM kept_routes),
         shipments AS (FROM kept_shipments), shipment_legs AS (FROM kept_legs),
         sensor_readings AS (SELECT DISTINCT * FROM kept_readings),
         shipment_events AS (SELECT DISTINCT * FROM kept_events)
    FROM {candidate_build}
),
attempts AS (SELECT 1::BIGINT AS attempt, * FROM first_build UNION ALL SELECT 2, * FROM {candidate_build})
SELECT *, failed_checks = 0 AS published,
       arg_max(candidate_rows, attempt) FILTER (failed_checks = 0) OVER (PARTITION BY model ORDER BY attempt)
           AS live_rows
FROM attempts
