WITH days AS (
    SELECT unnest(generate_series(min(ship_date), (SELECT max(leg_end_ts) FROM shipment_legs), INTERVAL 1 DAY)) AS d
    FROM shipments
)
SELECT d::DATE AS date_day, year(d) AS year, month(d) AS month, day(d) AS day_of_month,
       dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name, isodow(d) > 5 AS is_weekend
FROM days
