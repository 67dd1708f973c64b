-- Every raw reading, and whether another of its leg and device precedes it by less than 61 seconds.
SELECT *, coalesce(max(reading_ts) OVER earlier > reading_ts - INTERVAL 61 SECOND, false) AS is_duplicate
FROM sensor_readings
WINDOW earlier AS (
    PARTITION BY leg_id, device_id ORDER BY reading_ts NULLS FIRST, reading_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
