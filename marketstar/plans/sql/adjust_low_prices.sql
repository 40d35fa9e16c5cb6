-- adjust_low_prices: appended to the star-schema load's WITH list.
SELECT order_item_id, price FROM fact_adjusted
