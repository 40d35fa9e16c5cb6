-- customer_segments: appended to the star-schema load's WITH list.
SELECT customer_id, CAST(sum(price) AS DECIMAL(38,4)) AS total_spent,
       CASE WHEN sum(price) < 100 THEN 'Low Value' WHEN sum(price) BETWEEN 100 AND 500 THEN 'Medium Value'
            ELSE 'High Value' END AS customer_segment
FROM fact_order_items
GROUP BY customer_id
