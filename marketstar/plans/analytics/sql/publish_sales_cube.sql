, detail AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           g.state, p.category, f.order_id, c.customer_unique_id, f.price
    FROM fact_order_items f JOIN dim_customers c USING (customer_id) JOIN dim_geography g USING (geography_id)
         JOIN dim_products p USING (product_id)
)
SELECT year, month, state, grouping(category) = 0 AS by_category, category, count(*) AS items,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons, sum(price) AS revenue
FROM detail
GROUP BY GROUPING SETS ((year, month, state, category), (year, month, state), (year, month, category), (year, month),
                        (year, state, category), (year, state), (year, category), (year),
                        (state, category), (state), (category), ())
HAVING count(*) > 0
