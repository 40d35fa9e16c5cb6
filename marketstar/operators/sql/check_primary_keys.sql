-- check_primary_keys: appended to the star-schema load's WITH list.
, tuples AS (
    SELECT 'buyer_accounts' AS table_name, customer_id AS key, count(DISTINCT (customer_unique_id, city, state)) AS n
    FROM buyers_flagged GROUP BY customer_id
    UNION ALL SELECT 'order_headers', order_id, count(DISTINCT (customer_id, order_date)) FROM orders_flagged GROUP BY order_id
    UNION ALL SELECT 'product_catalog', product_id, count(DISTINCT (product_category_name, product_weight_g))
              FROM product_catalog GROUP BY product_id
    UNION ALL SELECT 'seller_accounts', seller_id, count(DISTINCT (city, state)) FROM sellers_flagged GROUP BY seller_id
)
SELECT table_name, key, n FROM tuples WHERE n > 1
