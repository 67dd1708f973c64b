SELECT leg_id, count(*) AS total_readings, count(*) FILTER (is_drift_flagged) AS drift_flagged_readings,
       total_readings - drift_flagged_readings AS clean_readings,
       sum(exposed_minutes)::BIGINT AS minutes_out_of_range,
       max(deviation_c) FILTER (NOT is_drift_flagged) AS max_temp_deviation_c
FROM {scored_readings}
GROUP BY leg_id
