SELECT as_of, max_loaded_at, date_sub('second', max_loaded_at, as_of) AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 72 * 3600 THEN 'error'
            WHEN age_seconds > 36 * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM (
    SELECT unnest(['2018-04-01 06:00:00', '2018-04-02 11:59:59', '2018-04-02 12:00:00', '2018-04-03 23:59:59',
                   '2018-04-04 00:00:00'])::TIMESTAMP AS as_of,
           max(order_purchase_timestamp) AS max_loaded_at
    FROM stg_orders
)
