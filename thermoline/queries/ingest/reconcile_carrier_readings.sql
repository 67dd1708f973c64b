WITH paired AS (
    SELECT record.leg_id, (main.temperature_value_c - record.temperature_value_c)::DECIMAL(30, 6) AS gap
    FROM {conform_carrier_readings} AS record
    LEFT JOIN {normalize_units} AS main
        ON main.leg_id = record.leg_id AND main.temperature_value_c IS NOT NULL
        AND main.reading_ts BETWEEN record.reading_ts - INTERVAL 15 MINUTE AND record.reading_ts
    WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY main.reading_ts DESC, reading_id DESC) = 1
)
SELECT leg_id, count(*) AS carrier_rows, count(gap) AS paired_rows, avg(gap)::DOUBLE AS mean_difference_c,
       max(abs(gap))::DOUBLE AS max_abs_difference_c, 2 * abs(sum(gap)) >= 3 * count(gap) AS disagrees
FROM paired
GROUP BY ALL
