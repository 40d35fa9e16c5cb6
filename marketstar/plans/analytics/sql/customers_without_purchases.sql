-- customers_without_purchases: appended to the star-schema load's WITH list.
SELECT customer_id FROM dim_customers
WHERE customer_id NOT IN (SELECT customer_id FROM fact_order_items)
