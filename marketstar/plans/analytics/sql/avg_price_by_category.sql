-- avg_price_by_category: appended to the star-schema load's WITH list.
SELECT p.category, CAST(CAST((2 * CAST(sum(f.price) * 10000 AS HUGEINT) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_price
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category
