-- repeat_buyers: appended to the star-schema load's WITH list.
SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.customer_unique_id
HAVING count(DISTINCT f.order_id) >= 2
