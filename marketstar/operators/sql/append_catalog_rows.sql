-- append_catalog_rows: appended to the star-schema load's WITH list.
SELECT product_id, product_category_name AS category, product_weight_g AS weight_g FROM product_catalog
