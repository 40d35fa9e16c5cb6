-- revenue_share_by_state: appended to the star-schema load's WITH list.
SELECT g.state,
       CAST(CAST((2 * 10000 * CAST(sum(f.price) * 10000 AS HUGEINT) + t.u) // (2 * NULLIF(t.u, 0)) AS DECIMAL(38,2))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS revenue_percentage
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id
CROSS JOIN (SELECT CAST(sum(price) * 10000 AS HUGEINT) AS u FROM fact_order_items) t
GROUP BY g.state, t.u
