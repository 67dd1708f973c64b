SELECT 'gold' AS layer, 'dim_product' AS model, 'table' AS kind, count(*) AS n_rows, 4::BIGINT AS n_columns
FROM {dim_product}
UNION ALL SELECT 'gold', 'dim_route', 'table', count(*), 5 FROM {dim_route}
UNION ALL SELECT 'gold', 'dim_carrier', 'table', count(*), 4 FROM {dim_carrier}
UNION ALL SELECT 'gold', 'dim_date', 'table', count(*), 8 FROM {dim_date}
UNION ALL SELECT 'gold', 'shipment_conditions', 'table', count(*), 20 FROM {leg_context}
