WITH batch AS MATERIALIZED {latest_landed_records},
applied AS MATERIALIZED (FROM {merge_landing_batch} WHERE action <> 'unchanged'),
new_shipments AS (SELECT shipment.* FROM batch WHERE shipment IS NOT NULL),
new_legs AS (SELECT leg.* FROM batch WHERE leg IS NOT NULL),
new_readings AS (FROM (SELECT reading.* FROM batch WHERE reading IS NOT NULL) ANTI JOIN sensor_readings USING (reading_id)),
merged_shipments AS (FROM new_shipments UNION ALL FROM shipments ANTI JOIN new_shipments USING (shipment_id)),
merged_legs AS (FROM new_legs UNION ALL FROM shipment_legs ANTI JOIN new_legs USING (leg_id)),
merged_readings AS (FROM sensor_readings UNION ALL FROM new_readings),
old_fact AS MATERIALIZED {shipment_conditions},
new_fact AS MATERIALIZED (
    WITH shipments AS (FROM merged_shipments), shipment_legs AS (FROM merged_legs), sensor_readings AS (FROM merged_readings)
    FROM {shipment_conditions}
),
new_drift AS (
    WITH shipments AS (FROM merged_shipments), shipment_legs AS (FROM merged_legs), sensor_readings AS (FROM merged_readings)
    FROM {device_drift}
),
flipped AS (
    SELECT device_id FROM (FROM new_drift UNION ALL FROM {device_drift}) WHERE is_drift_flagged
    GROUP BY device_id HAVING count(*) = 1
),
compared AS (
    SELECT leg_id,
           CASE WHEN o.leg_id IS NULL THEN 'inserted' WHEN n.leg_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
           to_json(o) AS was, to_json(n) AS became
    FROM old_fact o FULL JOIN new_fact n USING (leg_id)
),
changes AS (
    SELECT leg_id, change_type,
           CASE change_type WHEN 'updated' THEN array_to_string([
               name FOR name IN json_keys(was)
               IF (was ->> name) IS DISTINCT FROM (became ->> name)
                  AND NOT ifnull(json_type(was -> name) = 'DOUBLE'
                                 AND abs(try_cast(was ->> name AS DOUBLE) - try_cast(became ->> name AS DOUBLE)) <= 1e-9, false)
           ], ',') END AS changed_columns
    FROM compared
)
SELECT *,
       EXISTS (FROM applied WHERE source_table = 'shipment_legs' AND row_id = changes.leg_id) AS leg_changed,
       EXISTS (FROM merged_legs l JOIN applied ON source_table = 'shipments' AND row_id = l.shipment_id
               WHERE l.leg_id = changes.leg_id) AS shipment_changed,
       EXISTS (FROM new_readings r WHERE r.leg_id = changes.leg_id) AS has_new_readings,
       EXISTS (FROM merged_readings r JOIN flipped USING (device_id) WHERE r.leg_id = changes.leg_id) AS drift_flipped
FROM changes
WHERE change_type <> 'updated' OR changed_columns <> ''
