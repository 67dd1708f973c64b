SELECT * FROM routes UNION ALL BY NAME SELECT 'UNKNOWN' AS route_id
