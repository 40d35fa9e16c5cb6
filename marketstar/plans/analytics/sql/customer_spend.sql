-- customer_spend: appended to the star-schema load's WITH list.
SELECT customer_id, count(*) AS total_items, CAST(round(sum(price), 2) AS DECIMAL(38,2)) AS total_spent
FROM fact_order_items
GROUP BY customer_id
