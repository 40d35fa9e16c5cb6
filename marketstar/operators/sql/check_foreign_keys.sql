-- check_foreign_keys: appended to the star-schema load's WITH list.
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, order_id AS key, count(*) AS n FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY order_id
UNION ALL SELECT 'order_headers', 'customer_id', customer_id, count(*) FROM order_headers
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyer_accounts) GROUP BY customer_id
UNION ALL SELECT 'order_lines', 'product_id', product_id, count(*) FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY product_id
UNION ALL SELECT 'order_lines', 'seller_id', seller_id, count(*) FROM order_lines
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM seller_accounts) GROUP BY seller_id
