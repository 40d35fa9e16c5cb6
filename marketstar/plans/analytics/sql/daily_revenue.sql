-- daily_revenue: appended to the star-schema load's WITH list.
SELECT order_date, count(*) AS items, CAST(sum(price) AS DECIMAL(38,4)) AS revenue
FROM fact_order_items
GROUP BY order_date
