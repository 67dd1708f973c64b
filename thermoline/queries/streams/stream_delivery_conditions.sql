WITH deliveries AS (
    SELECT DISTINCT event_id, shipment_id, leg_id, event_ts
    FROM shipment_events
    WHERE event_type = 'delivered' AND leg_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT deliveries.*, count(temperature_value_c) AS readings,
       min(temperature_value_c) AS min_c, max(temperature_value_c) AS max_c
FROM deliveries LEFT JOIN {celsius_readings} AS reading
    ON reading.leg_id = deliveries.leg_id AND reading_ts BETWEEN event_ts - INTERVAL 60 MINUTE AND event_ts
GROUP BY ALL
