WITH marked AS (
    SELECT *, is_excursion AND NOT lag(is_excursion, 1, false) OVER timeline AS opens
    FROM {scored_readings}
    WHERE reading_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY leg_id ORDER BY reading_ts, reading_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY leg_id ORDER BY reading_ts, reading_id) AS episode_no
    FROM marked
)
SELECT leg_id, episode_no, min(reading_ts) AS start_ts, max(reading_ts) AS last_reading_ts, count(*) AS readings,
       ifnull(sum(exposed_minutes), 0)::BIGINT AS minutes, max(deviation_c) AS peak_deviation_c
FROM numbered
WHERE is_excursion
GROUP BY leg_id, episode_no
