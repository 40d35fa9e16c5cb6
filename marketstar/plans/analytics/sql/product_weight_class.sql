-- product_weight_class: appended to the star-schema load's WITH list.
SELECT product_id, category,
       CASE WHEN weight_g < 500 THEN 'Light' WHEN weight_g BETWEEN 500 AND 2000 THEN 'Medium' ELSE 'Heavy' END
           AS weight_class
FROM dim_products
