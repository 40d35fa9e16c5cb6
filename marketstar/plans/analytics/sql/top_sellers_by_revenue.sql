-- top_sellers_by_revenue: appended to the star-schema load's WITH list.
SELECT seller_id, revenue, items, row_number() OVER (ORDER BY revenue DESC, seller_id ASC) AS seller_rank
FROM (SELECT seller_id, CAST(sum(price) AS DECIMAL(38,4)) AS revenue, count(*) AS items
      FROM fact_order_items GROUP BY seller_id)
ORDER BY revenue DESC, seller_id ASC
LIMIT 10
