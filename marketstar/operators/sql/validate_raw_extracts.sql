-- validate_raw_extracts: appended to the star-schema load's WITH list.
, counts(table_name, rule, n) AS (
    SELECT 'buyer_accounts', 'missing_person', (SELECT count(*) FROM buyers_flagged WHERE customer_unique_id IS NULL)
    UNION ALL SELECT 'buyer_accounts', 'missing_place', (SELECT count(*) FROM buyers_flagged WHERE coalesce(city, '') = '' OR coalesce(state, '') = '')
    UNION ALL SELECT 'buyer_accounts', 'conflicting_id', (SELECT count(*) FROM buyers_clean WHERE customer_id NOT IN (SELECT customer_id FROM buyers_accepted))
    UNION ALL SELECT 'order_headers', 'missing_customer', (SELECT count(*) FROM orders_flagged WHERE customer_id IS NULL)
    UNION ALL SELECT 'order_headers', 'bad_timestamp', (SELECT count(*) FROM orders_flagged WHERE purchase_instant IS NULL)
    UNION ALL SELECT 'order_headers', 'conflicting_id', (SELECT count(*) FROM orders_flagged WHERE customer_id IS NOT NULL AND purchase_instant IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders_accepted))
    UNION ALL SELECT 'product_catalog', 'negative_weight', (SELECT count(*) FROM product_catalog WHERE product_weight_g < 0)
    UNION ALL SELECT 'product_catalog', 'conflicting_id', (SELECT count(*) FROM product_catalog WHERE (product_weight_g IS NULL OR product_weight_g >= 0) AND product_id NOT IN (SELECT product_id FROM products_accepted))
    UNION ALL SELECT 'seller_accounts', 'missing_place', (SELECT count(*) FROM sellers_flagged WHERE coalesce(city, '') = '' OR coalesce(state, '') = '')
    UNION ALL SELECT 'seller_accounts', 'conflicting_id', (SELECT count(*) FROM sellers_flagged WHERE coalesce(city, '') <> '' AND coalesce(state, '') <> '' AND seller_id NOT IN (SELECT seller_id FROM sellers_accepted))
    UNION ALL SELECT 'order_lines', 'unknown_product', (SELECT count(*) FROM lines_kept WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_accepted))
    UNION ALL SELECT 'order_lines', 'unknown_seller', (SELECT count(*) FROM lines_kept WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers_accepted))
    UNION ALL SELECT 'order_lines', 'negative_price', (SELECT count(*) FROM lines_kept WHERE price < 0)
    UNION ALL SELECT 'order_lines', 'negative_freight', (SELECT count(*) FROM lines_kept WHERE freight_value < 0)
)
SELECT table_name, rule, n FROM counts WHERE n > 0
