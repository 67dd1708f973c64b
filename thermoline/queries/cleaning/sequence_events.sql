SELECT *, count(*) OVER so_far AS event_sequence
FROM shipment_events
WINDOW so_far AS (PARTITION BY shipment_id ORDER BY event_ts NULLS FIRST, event_id ROWS UNBOUNDED PRECEDING)
