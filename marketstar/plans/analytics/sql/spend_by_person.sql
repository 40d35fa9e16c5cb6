-- spend_by_person: appended to the star-schema load's WITH list.
SELECT c.customer_unique_id, count(DISTINCT f.customer_id) AS buyer_records,
       count(DISTINCT f.order_id) AS orders, count(*) AS total_items,
       CAST(round(sum(f.price), 2) AS DECIMAL(38,2)) AS total_spent
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.customer_unique_id
