WITH stored AS (
    SELECT 'shipments' AS source_table, shipment_id AS row_id, s AS old_shipment FROM shipments AS s
    UNION BY NAME SELECT 'shipment_legs' AS source_table, leg_id AS row_id, l AS old_leg FROM shipment_legs AS l
    UNION BY NAME SELECT 'sensor_readings' AS source_table, reading_id AS row_id FROM sensor_readings
    UNION BY NAME SELECT 'shipment_events' AS source_table, event_id AS row_id FROM shipment_events
)
SELECT source_table, row_id, line_id, versions,
       CASE
           WHEN stored.row_id IS NULL THEN 'inserted'
           WHEN shipment IS DISTINCT FROM old_shipment OR leg IS DISTINCT FROM old_leg THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM {latest_landed_records} LEFT JOIN stored USING (source_table, row_id)
