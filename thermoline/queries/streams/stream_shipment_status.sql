SELECT shipment_id, event_type AS status, event_ts AS status_ts, leg_id,
       count(*) OVER shipment AS events, min(event_ts) OVER shipment AS first_event_ts
FROM (SELECT DISTINCT * FROM shipment_events)
WHERE shipment_id IS NOT NULL AND event_ts IS NOT NULL
    AND event_type IN ('picked_up', 'arrived_checkpoint', 'delivered')
WINDOW shipment AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (shipment ORDER BY event_ts DESC, event_id DESC) = 1
