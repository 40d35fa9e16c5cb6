-- revenue_by_weight_class: appended to the star-schema load's WITH list.
SELECT CASE WHEN p.weight_g < 500 THEN 'Light' WHEN p.weight_g BETWEEN 500 AND 2000 THEN 'Medium'
            ELSE 'Heavy' END AS weight_class,
       count(*) AS items, CAST(sum(f.price) AS DECIMAL(38,4)) AS revenue
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1
