-- refresh_warehouse_atomic: appended to the star-schema load's WITH list.
, violations AS (
    SELECT (SELECT count(*) FROM buyers_flagged WHERE customer_unique_id IS NULL)
         + (SELECT count(*) FROM buyers_flagged WHERE coalesce(city, '') = '' OR coalesce(state, '') = '')
         + (SELECT count(*) FROM buyers_clean WHERE customer_id NOT IN (SELECT customer_id FROM buyers_accepted))
         + (SELECT count(*) FROM orders_flagged WHERE customer_id IS NULL)
         + (SELECT count(*) FROM orders_flagged WHERE purchase_instant IS NULL)
         + (SELECT count(*) FROM orders_flagged WHERE customer_id IS NOT NULL AND purchase_instant IS NOT NULL
                                            AND order_id NOT IN (SELECT order_id FROM orders_accepted))
         + (SELECT count(*) FROM product_catalog WHERE product_weight_g < 0)
         + (SELECT count(*) FROM product_catalog WHERE (product_weight_g IS NULL OR product_weight_g >= 0)
                                            AND product_id NOT IN (SELECT product_id FROM products_accepted))
         + (SELECT count(*) FROM sellers_flagged WHERE coalesce(city, '') = '' OR coalesce(state, '') = '')
         + (SELECT count(*) FROM sellers_flagged WHERE coalesce(city, '') <> '' AND coalesce(state, '') <> ''
                                            AND seller_id NOT IN (SELECT seller_id FROM sellers_accepted))
         + (SELECT count(*) FROM lines_kept WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_accepted))
         + (SELECT count(*) FROM lines_kept WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers_accepted))
         + (SELECT count(*) FROM lines_kept WHERE price < 0)
         + (SELECT count(*) FROM lines_kept WHERE freight_value < 0) AS v
)
SELECT v = 0 AS published, v AS violations, CASE WHEN v = 0 THEN (SELECT count(*) FROM fact_order_items) ELSE 0 END AS fact_rows
FROM violations
