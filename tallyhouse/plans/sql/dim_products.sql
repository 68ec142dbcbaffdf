SELECT * RENAME (product_category_name_english AS product_category) FROM stg_products
