WITH scored AS (
    SELECT reading_id, leg_id, device_id,
           CASE WHEN is_drift_flagged THEN 'drift_excluded' WHEN deviation_c IS NULL THEN 'no_range'
                WHEN temperature_value IS NULL THEN 'no_value' WHEN is_excursion THEN 'out_of_range'
                ELSE 'in_range' END AS disposition
    FROM {scored_readings}
)
SELECT * FROM scored
UNION ALL
SELECT reading_id, leg_id, device_id,
       CASE WHEN is_duplicate THEN 'duplicate'
            WHEN leg_id IN (SELECT leg_id FROM shipment_legs) THEN 'no_shipment' ELSE 'no_leg' END
FROM {marked_readings}
WHERE is_duplicate OR reading_id NOT IN (SELECT reading_id FROM scored)
