-- preview_dimension: appended to the star-schema load's WITH list.
SELECT * FROM dim_dates ORDER BY date_id LIMIT 5
