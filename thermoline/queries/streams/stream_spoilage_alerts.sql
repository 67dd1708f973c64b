WITH running AS (
    SELECT *, sum(exposed_minutes) OVER (PARTITION BY leg_id ORDER BY reading_ts NULLS FIRST, reading_id) AS total
    FROM {scored_readings}
)
SELECT DISTINCT ON (leg_id) leg_id, shipment_id, product_id, reading_id AS trigger_reading_id, reading_ts AS trigger_ts,
       total::BIGINT AS minutes_at_trigger
FROM running
WHERE total > 30
ORDER BY reading_ts, reading_id
