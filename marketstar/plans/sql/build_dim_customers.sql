-- build_dim_customers: appended to the star-schema load's WITH list.
SELECT * FROM dim_customers
