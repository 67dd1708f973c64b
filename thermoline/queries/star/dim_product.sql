SELECT * FROM products UNION ALL BY NAME SELECT 'UNKNOWN' AS product_id, 'Unknown product' AS product_name
