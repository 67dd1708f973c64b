SELECT * FROM {raw_row_faults} WHERE reason IS NOT NULL
UNION ALL
SELECT table_name, key_value, unnest(repeat(['repeated_key'], n_rows - 1)) FROM {check_unique}
