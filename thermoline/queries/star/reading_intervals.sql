SELECT reading_id, leg_id, device_id, reading_ts, temperature_value_c, is_drift_flagged,
       minutes AS minutes_until_next_reading_or_leg_end
FROM {scored_readings}
