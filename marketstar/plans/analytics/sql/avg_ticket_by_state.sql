-- avg_ticket_by_state: appended to the star-schema load's WITH list.
SELECT g.state, CAST(CAST((2 * CAST(sum(f.price) * 10000 AS HUGEINT) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_ticket
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id
GROUP BY g.state
