SELECT product_id, date_trunc('hour', reading_ts) AS hour_start, count(*) AS readings,
       min(temperature_value_c) AS min_c, avg(temperature_value_c) AS mean_c, max(temperature_value_c) AS max_c,
       if(count(safe_temp_min_c + safe_temp_max_c) = 0, NULL,
          count(*) FILTER (temperature_value_c NOT BETWEEN safe_temp_min_c AND safe_temp_max_c)
       ) AS out_of_range_readings
FROM {celsius_readings} JOIN {leg_context} USING (leg_id) LEFT JOIN products USING (product_id)
WHERE reading_ts IS NOT NULL AND temperature_value IS NOT NULL
GROUP BY product_id, hour_start
