-- check_warehouse_keys: NULL or repeated primary keys of the published tables.
, keys(table_name, key) AS (
    SELECT 'dim_geography', CAST(geography_id AS VARCHAR) FROM dim_geography
    UNION ALL SELECT 'dim_customers', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_sellers', seller_id FROM dim_sellers
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
    UNION ALL SELECT 'dim_dates', CAST(date_id AS VARCHAR) FROM dim_dates
    UNION ALL SELECT 'fact_order_items', CAST(order_item_id AS VARCHAR) FROM fact_order_items
)
SELECT table_name, key, count(*) AS n FROM keys GROUP BY table_name, key HAVING count(*) > 1 OR key IS NULL
