-- cross_state_sales: appended to the star-schema load's WITH list.
SELECT g.state = sg.state AS same_state, count(*) AS items, CAST(sum(f.price) AS DECIMAL(38,4)) AS revenue
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id JOIN dim_sellers s ON f.seller_id = s.seller_id JOIN dim_geography sg ON s.geography_id = sg.geography_id
GROUP BY g.state = sg.state
