-- warehouse_row_counts: appended to the star-schema load's WITH list.
SELECT (SELECT count(*) FROM dim_geography) AS total_geographies,
       (SELECT count(*) FROM dim_customers) AS total_customers,
       (SELECT count(*) FROM dim_products) AS total_products,
       (SELECT count(*) FROM dim_dates) AS total_dates,
       (SELECT count(*) FROM fact_order_items) AS total_fact_rows
