WITH batch AS MATERIALIZED {latest_landed_records},
new_shipments AS (SELECT shipment.* FROM batch WHERE shipment IS NOT NULL),
new_legs AS (SELECT leg.* FROM batch WHERE leg IS NOT NULL),
new_readings AS (SELECT reading.* FROM batch WHERE reading IS NOT NULL),
new_events AS (SELECT scan.* FROM batch WHERE scan IS NOT NULL),
merged_shipments AS (FROM new_shipments UNION ALL FROM shipments ANTI JOIN new_shipments USING (shipment_id)),
merged_legs AS (FROM new_legs UNION ALL FROM shipment_legs ANTI JOIN new_legs USING (leg_id)),
merged_readings AS (FROM sensor_readings UNION ALL FROM new_readings ANTI JOIN sensor_readings USING (reading_id)),
merged_events AS (FROM shipment_events UNION ALL FROM new_events ANTI JOIN shipment_events USING (event_id)),
merged AS (
    WITH shipments AS (FROM merged_shipments), shipment_legs AS (FROM merged_legs),
         sensor_readings AS (FROM merged_readings), shipment_events AS (FROM merged_events)
    FROM {run_measures}
)
SELECT section, item, given.measure AS previous_value, merged.measure AS current_value
FROM merged LEFT JOIN {run_measures} AS given USING (section, item)
WHERE section <> 'new_risk' OR merged.at_risk AND given.at_risk IS NOT TRUE
