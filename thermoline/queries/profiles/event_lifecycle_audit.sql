WITH counted AS (
    SELECT shipment_id,
           count(DISTINCT event_id) FILTER (event_type = 'picked_up') AS pickups,
           count(DISTINCT event_id) FILTER (event_type = 'arrived_checkpoint') AS checkpoints,
           count(DISTINCT event_id) FILTER (event_type = 'delivered') AS deliveries,
           count(DISTINCT event_id) AS events,
           min(event_ts) FILTER (event_type = 'picked_up') AS picked_up_ts,
           min(event_ts) FILTER (event_type = 'delivered') AS delivered_ts
    FROM shipments LEFT JOIN shipment_events USING (shipment_id)
    GROUP BY shipment_id
),
with_legs AS (
    SELECT *, (SELECT count(*) FROM shipment_legs AS leg WHERE leg.shipment_id = counted.shipment_id) AS legs
    FROM counted
),
overtaken AS (
    SELECT shipment_id FROM shipment_events AS one JOIN shipment_events AS other USING (shipment_id)
    WHERE one.event_ts < other.event_ts AND one.ingested_at > other.ingested_at
)
SELECT shipment_id, legs, pickups, checkpoints, deliveries, events - pickups - checkpoints - deliveries AS other_events,
       [pickups, checkpoints, deliveries] = [1, legs - 1, 1] AS is_complete,
       shipment_id IN (FROM overtaken) AS arrived_out_of_order,
       date_sub('minute', picked_up_ts, delivered_ts) AS transit_minutes
FROM with_legs
