, landed AS (
    SELECT customer_id, loaded_at, min((customer_unique_id, city, state)) AS v
    FROM buyers_clean GROUP BY ALL
),
opened AS (
    SELECT * FROM landed
    QUALIFY lag(v) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS DISTINCT FROM v
)
SELECT customer_id, row_number() OVER w AS version, v[1] AS customer_unique_id, v[2] AS city, v[3] AS state,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
