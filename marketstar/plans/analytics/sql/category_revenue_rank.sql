-- category_revenue_rank: appended to the star-schema load's WITH list.
, rounded AS (
    SELECT p.category, CAST(round(sum(f.price), 2) AS DECIMAL(38,2)) AS revenue FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category
)
SELECT category, revenue, rank() OVER (ORDER BY revenue DESC) AS category_rank FROM rounded
