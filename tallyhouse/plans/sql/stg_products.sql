SELECT product_id, product_category_name,
       coalesce(t.product_category_name_english, product_category_name) AS product_category_name_english,
       nullif(COLUMNS('^product_.*_(?:g|cm)$'), '')::INT AS '\0'
FROM raw_products LEFT JOIN category_translation t USING (product_category_name)
