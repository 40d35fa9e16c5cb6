-- seller_revenue_by_state: appended to the star-schema load's WITH list.
SELECT sg.state AS seller_state, count(DISTINCT f.seller_id) AS sellers, count(*) AS items,
       CAST(sum(f.price) AS DECIMAL(38,4)) AS revenue
FROM fact_order_items f JOIN dim_sellers s ON f.seller_id = s.seller_id JOIN dim_geography sg ON s.geography_id = sg.geography_id
GROUP BY sg.state
