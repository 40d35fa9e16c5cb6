-- segment_counts_by_state: appended to the star-schema load's WITH list.
, per_customer AS (
    SELECT g.state, f.customer_id, sum(f.price) AS s FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id GROUP BY g.state, f.customer_id
)
SELECT state,
       CASE WHEN s < 100 THEN 'Low Value' WHEN s BETWEEN 100 AND 500 THEN 'Medium Value' ELSE 'High Value' END
           AS customer_segment,
       count(*) AS customers, CAST(sum(s) AS DECIMAL(38,4)) AS total_spent
FROM per_customer GROUP BY 1, 2
