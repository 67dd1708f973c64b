WITH gaps AS (
    SELECT leg_id, reading_id,
           date_sub('minute', reading_ts, lead(reading_ts) OVER (PARTITION BY leg_id ORDER BY reading_ts)) AS gap
    FROM {dedup_readings}
),
counted AS (
    SELECT leg_id,
           if(leg_start_ts <= leg_end_ts, date_sub('minute', leg_start_ts, leg_end_ts) // 15 + 1, NULL) AS expected,
           count(reading_id) AS observed, max(gap) AS longest
    FROM shipment_legs LEFT JOIN gaps USING (leg_id)
    GROUP BY ALL
)
SELECT leg_id, expected AS expected_readings, observed AS observed_readings,
       if(observed > expected, 0, expected - observed) AS missing_readings, longest AS longest_gap_minutes
FROM counted
