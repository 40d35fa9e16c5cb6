-- insert_or_ignore_buyers: appended to the star-schema load's WITH list.
, records AS (
    SELECT customer_id, customer_unique_id, city, state, loaded_at FROM buyers_flagged
    WHERE customer_unique_id IS NOT NULL AND coalesce(city, '') <> '' AND coalesce(state, '') <> ''
)
SELECT customer_id, customer_unique_id, city, state, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY loaded_at ASC, customer_unique_id, city, state) AS rn
    FROM records)
WHERE rn = 1
