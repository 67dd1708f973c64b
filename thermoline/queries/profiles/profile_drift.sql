SELECT *
FROM (SELECT count(*) AS devices_assessed, count(*) FILTER (is_drift_flagged) AS devices_flagged FROM {device_drift})
POSITIONAL JOIN
     (SELECT count(*) AS readings, count(*) FILTER (is_drift_flagged) AS flagged_readings FROM {flag_readings})
