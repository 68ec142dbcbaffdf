WITH directions AS (
    SELECT zip_code_prefix AS zip,
           [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS direction
    FROM dim_geolocation
), trips AS (
    SELECT freight_value, order_delivered_customer_date > order_estimated_delivery_date AS late,
           2 * 6371 * asin(list_distance(a.direction, b.direction) / 2) AS km
    FROM distinct_items JOIN distinct_orders USING (order_id)
    LEFT JOIN dim_sellers USING (seller_id) LEFT JOIN distinct_customers USING (customer_id)
    LEFT JOIN directions a ON a.zip = seller_zip_code_prefix
    LEFT JOIN directions b ON b.zip = customer_zip_code_prefix
)
SELECT (floor(km / 100) * 100)::INT AS band_km, count(*) AS item_count, count(*) FILTER (late) AS late_items,
       avg(km) AS avg_km, avg(freight_value) AS avg_freight
FROM trips GROUP BY ALL
