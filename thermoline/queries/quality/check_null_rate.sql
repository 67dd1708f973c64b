WITH named AS (
    SELECT date_trunc('week', ship_date)::DATE AS ship_week,
           unnest(['product_id', 'route_id']) AS column_name, unnest([product_id, route_id]) AS id
    FROM shipments
)
SELECT ship_week, column_name, count(*) AS n_rows, 1 - count(id) / count(*) AS null_rate
FROM named
GROUP BY ship_week, column_name
HAVING 20 * count(id) < 19 * count(*)
