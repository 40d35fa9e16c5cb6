, statuses AS (
    SELECT order_id, order_status
    FROM orders_flagged
    WHERE customer_id IS NOT NULL AND purchase_instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, order_status) = 1
)
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month, s.order_status,
       count(DISTINCT f.order_id) AS orders, count(*) AS items, sum(f.price) AS revenue
FROM fact_order_items f JOIN statuses s USING (order_id)
GROUP BY ALL
