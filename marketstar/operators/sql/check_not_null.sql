-- check_not_null: appended to the star-schema load's WITH list.
SELECT 'buyer_accounts' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL) AS n FROM buyers_flagged
UNION ALL SELECT 'buyer_accounts', 'customer_city', count(*) FILTER (WHERE coalesce(city, '') = '') FROM buyers_flagged
UNION ALL SELECT 'buyer_accounts', 'customer_state', count(*) FILTER (WHERE coalesce(state, '') = '') FROM buyers_flagged
UNION ALL SELECT 'order_headers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM orders_flagged
UNION ALL SELECT 'order_headers', 'order_purchase_timestamp', count(*) FILTER (WHERE purchase_instant IS NULL) FROM orders_flagged
UNION ALL SELECT 'order_lines', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_lines
UNION ALL SELECT 'seller_accounts', 'seller_city', count(*) FILTER (WHERE coalesce(city, '') = '') FROM sellers_flagged
UNION ALL SELECT 'seller_accounts', 'seller_state', count(*) FILTER (WHERE coalesce(state, '') = '') FROM sellers_flagged
