SELECT * EXCLUDE (fields) FROM {parsed_landing_lines}
