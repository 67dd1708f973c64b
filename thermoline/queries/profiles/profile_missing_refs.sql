SELECT count(*) AS shipments, count(*) - count(product_id) AS missing_product,
       count(*) - count(route_id) AS missing_route, count(*) - count(coalesce(product_id, route_id)) AS missing_both
FROM shipments
