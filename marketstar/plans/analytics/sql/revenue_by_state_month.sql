-- revenue_by_state_month: appended to the star-schema load's WITH list.
SELECT g.state, d.year, d.month, count(*) AS items, CAST(sum(f.price) AS DECIMAL(38,4)) AS revenue
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id JOIN dim_dates d ON f.order_date = d.date_id
GROUP BY g.state, d.year, d.month
