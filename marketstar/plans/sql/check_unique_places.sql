-- check_unique_places: appended to the star-schema load's WITH list.
SELECT city, state, count(*) AS n FROM dim_geography GROUP BY city, state HAVING count(*) > 1
