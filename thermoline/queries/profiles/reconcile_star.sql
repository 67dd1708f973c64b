WITH counts (rule, expected, actual) AS (
    SELECT 'fact_rows', count(*), (SELECT count(*) FROM {leg_context}) FROM shipment_legs
    UNION ALL SELECT 'product_rows', count(*) + 1, (SELECT count(*) FROM {dim_product}) FROM products
    UNION ALL SELECT 'route_rows', count(*) + 1, (SELECT count(*) FROM {dim_route}) FROM routes
    UNION ALL SELECT 'carrier_rows', count(*), (SELECT count(*) FROM {dim_carrier}) FROM carriers
    UNION ALL SELECT 'negative_minutes', 0, count(*) FROM {leg_excursions} WHERE minutes_out_of_range < 0
)
SELECT *, expected = actual AS passed FROM counts
