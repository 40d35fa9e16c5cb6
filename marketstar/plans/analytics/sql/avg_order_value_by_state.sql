-- avg_order_value_by_state: appended to the star-schema load's WITH list.
, per_order AS (
    SELECT g.state, f.order_id, sum(f.price) AS r FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id GROUP BY g.state, f.order_id
)
SELECT state, count(*) AS orders, CAST(CAST((2 * CAST(sum(r) * 10000 AS HUGEINT) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_order_value
FROM per_order GROUP BY state
