, labelled AS (
    SELECT l.price, CASE
        WHEN l.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'order_missing'
        WHEN o.order_id IS NULL THEN 'order_rejected'
        WHEN o.customer_id NOT IN (SELECT customer_id FROM buyer_accounts) THEN 'buyer_missing'
        WHEN o.customer_id NOT IN (SELECT customer_id FROM buyers_accepted) THEN 'buyer_rejected'
        WHEN coalesce(l.product_id NOT IN (SELECT product_id FROM products_accepted), true) THEN 'unknown_product'
        WHEN coalesce(l.seller_id NOT IN (SELECT seller_id FROM sellers_accepted), true) THEN 'unknown_seller'
        WHEN l.price < 0 THEN 'negative_price'
        WHEN l.freight_value < 0 THEN 'negative_freight'
        WHEN l.price IS NULL THEN 'null_price'
        ELSE 'published' END AS outcome
    FROM order_lines l LEFT JOIN orders_accepted o ON l.order_id = o.order_id
)
SELECT outcome, count(*) AS n, sum(price) AS raw_price,
       CASE WHEN outcome = 'published' THEN (SELECT sum(price) FROM fact_order_items) END AS fact_price
FROM labelled GROUP BY outcome
