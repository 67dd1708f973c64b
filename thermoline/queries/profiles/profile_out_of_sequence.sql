SELECT DISTINCT event_id, shipment_id, event_ts, ingested_at, date_sub('second', ingested_at, event_ts) AS lead_seconds
FROM shipment_events
WHERE event_type = 'delivered' AND ingested_at < event_ts
