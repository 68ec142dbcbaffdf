SELECT d AS date_day, strftime(d, '%Y%m%d')::INT AS date_key, year(d) AS year, month(d) AS month, day(d) AS day,
       isodow(d) AS day_of_week, strftime(d, '%Y-%m') AS year_month, quarter(d) AS quarter
FROM (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE,
                                  INTERVAL 1 DAY))::DATE AS d
    FROM stg_orders
)
