WITH deliveries AS (
    SELECT DISTINCT ON (shipment_id) shipment_id, event_ts AS delivered_ts, ingested_at AS delivery_ingested_at
    FROM shipment_events
    WHERE event_type = 'delivered' AND shipment_id IS NOT NULL AND event_ts IS NOT NULL AND ingested_at IS NOT NULL
    ORDER BY event_ts, event_id
)
SELECT shipment_id, delivered_ts, delivery_ingested_at,
       count(*) FILTER (reading_ts <= delivered_ts) AS transit_readings,
       count(*) FILTER (reading_ts <= delivered_ts AND ingested_at > delivery_ingested_at) AS late_readings,
       count(*) FILTER (reading_ts > delivered_ts) AS post_delivery_readings
FROM deliveries LEFT JOIN shipment_legs USING (shipment_id) LEFT JOIN {dedup_readings} USING (leg_id)
GROUP BY ALL
