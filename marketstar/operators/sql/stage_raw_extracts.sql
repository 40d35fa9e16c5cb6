-- stage_raw_extracts: appended to the star-schema load's WITH list.
SELECT 'buyer_accounts' AS table_name, count(*) AS n FROM buyer_accounts
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'seller_accounts', count(*) FROM seller_accounts
