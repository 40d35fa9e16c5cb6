-- category_pairs_in_orders: appended to the star-schema load's WITH list.
, order_categories AS (
    SELECT DISTINCT f.order_id, p.category FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id WHERE p.category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
FROM order_categories a JOIN order_categories b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category
