-- check_ranges: appended to the star-schema load's WITH list.
SELECT 'product_catalog' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE product_weight_g < 0) AS n FROM product_catalog
UNION ALL SELECT 'order_lines', 'price', count(*) FILTER (WHERE price < 0) FROM order_lines
UNION ALL SELECT 'order_lines', 'freight_value', count(*) FILTER (WHERE freight_value < 0) FROM order_lines
