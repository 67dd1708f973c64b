WITH bookings AS (
    SELECT leg_id, device_id, leg_start_ts, leg_end_ts FROM shipment_legs WHERE leg_end_ts > leg_start_ts
)
SELECT own.*, count(*) - 1 AS overlapping_legs
FROM bookings AS own JOIN bookings AS other USING (device_id)
WHERE other.leg_start_ts < own.leg_end_ts AND own.leg_start_ts < other.leg_end_ts
GROUP BY ALL
