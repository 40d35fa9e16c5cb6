, priced AS (
    SELECT f.*, p.category,
           row_number() OVER (PARTITION BY p.category ORDER BY f.price) AS place,
           count(*) OVER (PARTITION BY p.category) AS n
    FROM fact_order_items f JOIN dim_products p USING (product_id)
),
usual AS (
    SELECT category, CAST((min(price) + max(price)) * 0.5 AS DECIMAL(19,5)) AS usual_price
    FROM priced WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY category
)
SELECT order_item_id, order_id, product_id, p.category, price, usual_price
FROM priced p JOIN usual u ON p.category IS NOT DISTINCT FROM u.category
WHERE price > 100 * usual_price
