WITH timed AS (FROM shipment_legs WHERE leg_end_ts > leg_start_ts),
pieces AS (
    SELECT shipment_id, moment AS since, lead(moment) OVER (PARTITION BY shipment_id ORDER BY moment) AS until
    FROM (SELECT DISTINCT shipment_id, unnest([leg_start_ts, leg_end_ts]) AS moment FROM timed)
),
coverage AS (
    SELECT shipment_id, (ifnull(sum(span) FILTER (covering = 0), 0) // 1000000)::BIGINT AS gap_seconds,
           (ifnull(sum(span) FILTER (covering > 1), 0) // 1000000)::BIGINT AS overlap_seconds
    FROM (SELECT shipment_id, epoch_us(until) - epoch_us(since) AS span,
                 (SELECT count(*) FROM timed
                  WHERE timed.shipment_id = pieces.shipment_id AND leg_start_ts <= since AND leg_end_ts >= until) AS covering
          FROM pieces)
    GROUP BY shipment_id
),
chains AS (
    SELECT shipment_id, count(*) AS legs, sum(planned_distance_km) AS planned_km,
           bool_and(ifnull(leg_sequence = place AND is_final_leg = (place = places), false)) AS is_complete
    FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY leg_sequence) AS place,
                 count(*) OVER (PARTITION BY shipment_id) AS places
          FROM shipment_legs)
    GROUP BY shipment_id
)
SELECT shipment_id, ifnull(legs, 0) AS legs, ifnull(is_complete, false) AS is_complete, gap_seconds, overlap_seconds,
       planned_km, distance_km AS route_km
FROM shipments LEFT JOIN chains USING (shipment_id) LEFT JOIN coverage USING (shipment_id) LEFT JOIN routes USING (route_id)
