-- top_category: appended to the star-schema load's WITH list.
SELECT category FROM (
    SELECT p.category, sum(f.price) AS r FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category
)
ORDER BY r DESC, category ASC NULLS FIRST
LIMIT 1
