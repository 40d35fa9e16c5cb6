-- The star-schema load as plain SQL over the five raw extracts (DuckDB dialect).
-- An independent statement of what the Spark load computes, used as a test
-- oracle: every analysis query's SQL is appended to this WITH list and reads
-- the CTEs dim_geography, dim_customers, dim_sellers, dim_products, dim_dates
-- and fact_order_items.
WITH
buyers_flagged AS (
    SELECT *,
        translate(trim(customer_city), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS city,
        translate(trim(customer_state), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS state
    FROM buyer_accounts
),
buyers_clean AS (
    SELECT * FROM buyers_flagged
    WHERE customer_unique_id IS NOT NULL
      AND coalesce(city, '') <> '' AND coalesce(state, '') <> ''
),
buyers_accepted AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(city) AS city, min(state) AS state
    FROM buyers_clean
    GROUP BY customer_id
    HAVING count(DISTINCT (customer_unique_id, city, state)) = 1
),
orders_parts AS (
    SELECT *,
        regexp_extract(order_purchase_timestamp,
            '^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'frac', 'zone']) AS p,
        regexp_full_match(coalesce(order_purchase_timestamp, ''),
            '(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AS iso
    FROM order_headers
),
orders_parsed AS (
    SELECT *,
        CASE WHEN iso
              AND TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(p.mi AS INTEGER) <= 59 AND TRY_CAST(p.s AS INTEGER) <= 59
              AND (p.zone IN ('', 'Z') OR (TRY_CAST(substr(p.zone, 2, 2) AS INTEGER) <= 23
                                          AND TRY_CAST(substr(p.zone, 5, 2) AS INTEGER) <= 59))
             THEN try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s,
                               '%Y-%m-%d %H:%M:%S')
                  + to_microseconds(CASE WHEN p.frac = '' THEN 0
                                         ELSE TRY_CAST(rpad(substr(p.frac, 2, 6), 6, '0') AS BIGINT) END)
                  - to_seconds(CASE WHEN p.zone IN ('', 'Z') THEN 0
                                    ELSE (CASE WHEN substr(p.zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                                         * (TRY_CAST(substr(p.zone, 2, 2) AS BIGINT) * 3600
                                            + TRY_CAST(substr(p.zone, 5, 2) AS BIGINT) * 60) END)
        END AS purchase_instant
    FROM orders_parts
),
orders_flagged AS (
    SELECT *, CAST(purchase_instant AS DATE) AS order_date FROM orders_parsed
),
orders_accepted AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
           min(purchase_instant) AS purchase_instant
    FROM orders_flagged
    WHERE customer_id IS NOT NULL AND purchase_instant IS NOT NULL
    GROUP BY order_id
    HAVING count(DISTINCT (customer_id, order_date)) = 1
),
products_accepted AS (
    SELECT product_id, min(product_category_name) AS category, min(product_weight_g) AS weight_g
    FROM product_catalog
    WHERE product_weight_g IS NULL OR product_weight_g >= 0
    GROUP BY product_id
    HAVING count(DISTINCT (product_category_name, product_weight_g)) = 1
),
sellers_flagged AS (
    SELECT *,
        translate(trim(seller_city), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS city,
        translate(trim(seller_state), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS state
    FROM seller_accounts
),
sellers_accepted AS (
    SELECT seller_id, min(city) AS city, min(state) AS state
    FROM sellers_flagged
    WHERE coalesce(city, '') <> '' AND coalesce(state, '') <> ''
    GROUP BY seller_id
    HAVING count(DISTINCT (city, state)) = 1
),
buyer_places AS (
    SELECT row_number() OVER (ORDER BY state, city) AS geography_id, city, state
    FROM (SELECT DISTINCT city, state FROM buyers_accepted)
),
seller_places AS (
    SELECT (SELECT count(*) FROM buyer_places) + row_number() OVER (ORDER BY state, city) AS geography_id,
           city, state
    FROM (SELECT DISTINCT city, state FROM sellers_accepted
          EXCEPT SELECT city, state FROM buyer_places)
),
dim_geography AS (
    SELECT geography_id, city, state FROM buyer_places
    UNION ALL
    SELECT geography_id, city, state FROM seller_places
),
dim_customers AS (
    SELECT b.customer_id, b.customer_unique_id, g.geography_id
    FROM buyers_accepted b JOIN buyer_places g ON b.city = g.city AND b.state = g.state
),
dim_sellers AS (
    SELECT s.seller_id, g.geography_id
    FROM sellers_accepted s JOIN dim_geography g ON s.city = g.city AND s.state = g.state
),
dim_products AS (
    SELECT product_id, category, weight_g FROM products_accepted
),
dim_dates AS (
    SELECT date_id, CAST(day(date_id) AS INTEGER) AS day, CAST(month(date_id) AS INTEGER) AS month,
           CAST(year(date_id) AS INTEGER) AS year
    FROM (SELECT DISTINCT order_date AS date_id FROM orders_flagged WHERE order_date IS NOT NULL)
),
eligible_orders AS (
    SELECT * FROM orders_accepted WHERE customer_id IN (SELECT customer_id FROM buyers_accepted)
),
lines_kept AS (
    SELECT l.order_id, o.customer_id, l.seller_id, l.product_id, o.order_date, o.purchase_instant,
           l.price, l.freight_value, l.loaded_at
    FROM order_lines l JOIN eligible_orders o ON l.order_id = o.order_id
),
fact_rows AS (
    SELECT order_id, customer_id, seller_id, product_id, order_date,
           CAST(price AS DECIMAL(18,4)) AS price, CAST(freight_value AS DECIMAL(18,4)) AS freight_value,
           purchase_instant, loaded_at
    FROM lines_kept
    WHERE product_id IN (SELECT product_id FROM products_accepted)
      AND seller_id IN (SELECT seller_id FROM sellers_accepted)
      AND coalesce(price, 0) >= 0 AND coalesce(freight_value, 0) >= 0
),
fact_keyed AS (
    SELECT row_number() OVER (ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST,
                                       seller_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST)
               AS order_item_id,
           *
    FROM fact_rows
),
fact_adjusted AS (
    SELECT order_item_id, order_id, customer_id, seller_id, product_id, order_date,
           CASE WHEN price < 50 THEN CAST(price * 1.02 AS DECIMAL(18,4)) ELSE price END AS price,
           freight_value, purchase_instant, loaded_at
    FROM fact_keyed
),
fact_order_items AS (
    SELECT order_item_id, order_id, customer_id, seller_id, product_id, order_date, price, freight_value
    FROM fact_adjusted
    WHERE price IS NOT NULL
)
