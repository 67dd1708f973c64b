SELECT device_id, count(*) AS raw_readings, count(*) FILTER (is_duplicate) AS duplicate_readings,
       duplicate_readings / raw_readings AS duplicate_share
FROM {marked_readings}
GROUP BY device_id
