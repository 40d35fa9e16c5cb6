-- build_dim_geography: appended to the star-schema load's WITH list.
SELECT geography_id, city, state FROM buyer_places
