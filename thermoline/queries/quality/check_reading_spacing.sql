WITH stages AS (SELECT 'raw' AS stage, * FROM sensor_readings UNION ALL SELECT 'deduped', * FROM {dedup_readings})
SELECT stage, leg_id, device_id, reading_ts, max(reading_ts) OVER earlier AS prev_reading_ts
FROM stages
WINDOW earlier AS (
    PARTITION BY stage, leg_id, device_id ORDER BY reading_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY reading_ts < prev_reading_ts + INTERVAL 61 SECOND
