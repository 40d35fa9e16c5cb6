-- duplicate_line_report: appended to the star-schema load's WITH list.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, loaded_at, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
