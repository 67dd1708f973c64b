SELECT * FROM {dedup_readings} WHERE reading_ts IS NOT NULL
