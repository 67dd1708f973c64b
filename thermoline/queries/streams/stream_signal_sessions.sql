WITH marked AS (
    SELECT *, ifnull(reading_ts > lag(reading_ts) OVER logger + INTERVAL 20 MINUTE, true) AS opens
    FROM {celsius_readings}
    WHERE leg_id IS NOT NULL AND device_id IS NOT NULL AND reading_ts IS NOT NULL
    WINDOW logger AS (PARTITION BY leg_id, device_id ORDER BY reading_ts)
),
assigned AS (
    SELECT *,
           max(reading_ts) FILTER (opens) OVER (PARTITION BY leg_id, device_id ORDER BY reading_ts) AS first_reading_ts
    FROM marked
)
SELECT leg_id, device_id, first_reading_ts, max(reading_ts) AS last_reading_ts, count(*) AS readings
FROM assigned
GROUP BY ALL
