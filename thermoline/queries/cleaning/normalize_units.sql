SELECT kept.*, temperature_value_c FROM {dedup_readings} AS kept JOIN {celsius_readings} USING (reading_id)
