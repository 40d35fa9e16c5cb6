-- category_monthly_growth: appended to the star-schema load's WITH list.
, monthly AS (
    SELECT p.category, d.year, d.month, CAST(round(sum(f.price), 2) AS DECIMAL(38,2)) AS revenue
    FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id JOIN dim_dates d ON f.order_date = d.date_id
    GROUP BY p.category, d.year, d.month
)
SELECT category, year, month, revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY category ORDER BY year, month) AS DECIMAL(38,2)) AS growth
FROM monthly
