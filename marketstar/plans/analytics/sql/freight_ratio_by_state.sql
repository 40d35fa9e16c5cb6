-- freight_ratio_by_state: appended to the star-schema load's WITH list.
, per_state AS (
    SELECT g.state, CAST(sum(f.price) AS DECIMAL(38,4)) AS revenue,
           CAST(coalesce(sum(f.freight_value), 0) AS DECIMAL(38,4)) AS freight
    FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_geography g ON c.geography_id = g.geography_id GROUP BY g.state
)
SELECT state, revenue, freight,
       CAST(CAST((2 * 10000 * CAST(freight * 10000 AS HUGEINT) + CAST(revenue * 10000 AS HUGEINT))
                 // (2 * NULLIF(CAST(revenue * 10000 AS HUGEINT), 0)) AS DECIMAL(38,4))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS freight_ratio
FROM per_state
