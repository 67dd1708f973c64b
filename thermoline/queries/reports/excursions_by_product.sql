SELECT product_id,
       if(product_id = 'UNKNOWN' AND products.product_id IS NULL, 'Unknown product', products.product_name)
           AS product_name,
       count(*) AS legs, avg(minutes_out_of_range) AS mean_minutes,
       quantile_cont(minutes_out_of_range, 0.5) AS median_minutes,
       quantile_cont(minutes_out_of_range, 0.9) AS p90_minutes, max(minutes_out_of_range) AS max_minutes
FROM {shipment_conditions} LEFT JOIN products USING (product_id)
WHERE spoilage_risk_flag IS NOT NULL AND minutes_out_of_range IS NOT NULL
GROUP BY ALL
