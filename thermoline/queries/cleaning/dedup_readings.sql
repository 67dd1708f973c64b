SELECT * EXCLUDE (is_duplicate) FROM {marked_readings} WHERE NOT is_duplicate
