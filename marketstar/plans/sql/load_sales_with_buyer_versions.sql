, landed AS (
    SELECT customer_id, loaded_at, min((customer_unique_id, city, state)) AS v
    FROM buyers_clean GROUP BY ALL
),
opened AS (
    SELECT * FROM landed
    QUALIFY lag(v) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS DISTINCT FROM v
),
versions AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at) AS version, v, loaded_at
    FROM opened
)
SELECT l.order_id, o.customer_id, b.version AS buyer_version, b.v[1] AS customer_unique_id, b.v[2] AS city, b.v[3] AS state,
       l.seller_id, l.product_id, o.order_date,
       CASE WHEN price < 50 THEN CAST(price * 1.02 AS DECIMAL(18,4)) ELSE CAST(price AS DECIMAL(18,4)) END AS price,
       CAST(freight_value AS DECIMAL(18,4)) AS freight_value
FROM order_lines l JOIN orders_accepted o USING (order_id) JOIN versions b USING (customer_id)
WHERE b.version = (SELECT coalesce(max(e.version), 1) FROM versions e
                   WHERE e.customer_id = o.customer_id AND e.loaded_at AT TIME ZONE 'UTC' <= o.purchase_instant)
  AND product_id IN (SELECT product_id FROM products_accepted)
  AND seller_id IN (SELECT seller_id FROM sellers_accepted)
  AND price >= 0 AND coalesce(freight_value, 0) >= 0
