-- check_warehouse_foreign_keys: published rows whose reference has no parent row.
SELECT 'dim_customers' AS table_name, 'geography_id' AS column_name, CAST(geography_id AS VARCHAR) AS key, count(*) AS n
FROM dim_customers WHERE geography_id NOT IN (SELECT geography_id FROM dim_geography) GROUP BY geography_id
UNION ALL SELECT 'dim_sellers', 'geography_id', CAST(geography_id AS VARCHAR), count(*)
FROM dim_sellers WHERE geography_id NOT IN (SELECT geography_id FROM dim_geography) GROUP BY geography_id
UNION ALL SELECT 'fact_order_items', 'customer_id', customer_id, count(*)
FROM fact_order_items WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers) GROUP BY customer_id
UNION ALL SELECT 'fact_order_items', 'seller_id', seller_id, count(*)
FROM fact_order_items WHERE seller_id NOT IN (SELECT seller_id FROM dim_sellers) GROUP BY seller_id
UNION ALL SELECT 'fact_order_items', 'product_id', product_id, count(*)
FROM fact_order_items WHERE product_id NOT IN (SELECT product_id FROM dim_products) GROUP BY product_id
UNION ALL SELECT 'fact_order_items', 'order_date', CAST(order_date AS VARCHAR), count(*)
FROM fact_order_items WHERE order_date NOT IN (SELECT date_id FROM dim_dates) GROUP BY order_date
