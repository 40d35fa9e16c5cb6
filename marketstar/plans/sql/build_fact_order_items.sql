-- build_fact_order_items: appended to the star-schema load's WITH list.
SELECT order_id, customer_id, seller_id, product_id, order_date, price, freight_value FROM fact_rows
