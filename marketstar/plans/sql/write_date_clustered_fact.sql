-- write_date_clustered_fact: appended to the star-schema load's WITH list.
SELECT * FROM fact_order_items WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
