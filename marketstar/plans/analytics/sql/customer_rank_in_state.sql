-- customer_rank_in_state: appended to the star-schema load's WITH list.
, per_customer AS (
    SELECT g.state, f.customer_id, sum(f.price) AS s FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id GROUP BY g.state, f.customer_id
)
SELECT state, customer_id, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_spent,
       rank() OVER (PARTITION BY state ORDER BY s DESC) AS state_rank
FROM per_customer
