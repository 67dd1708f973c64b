-- The cleaned readings of known legs, with their interval, their deviation and the minutes that they add to the leg.
WITH measured AS (
    SELECT reading.*, shipment_id, product_id, carrier_id, safe_temp_min_c, safe_temp_max_c,
           date_sub('minute', reading_ts, lead(reading_ts, 1, leg_end_ts) OVER timeline) AS minutes,
           if(safe_temp_min_c + safe_temp_max_c IS NULL, NULL, coalesce(
               nullif(greatest(safe_temp_min_c - temperature_value_c, 0), 0),
               greatest(temperature_value_c - safe_temp_max_c, 0)
           )) AS deviation_c
    FROM {flag_readings} AS reading JOIN {leg_context} USING (leg_id) LEFT JOIN products USING (product_id)
    WINDOW timeline AS (PARTITION BY leg_id ORDER BY reading_ts NULLS FIRST, reading_id)
)
SELECT *, coalesce(deviation_c > 0, false) AND NOT is_drift_flagged AS is_excursion,
       if(is_excursion, minutes * (minutes > 0)::INT, 0) AS exposed_minutes
FROM measured
