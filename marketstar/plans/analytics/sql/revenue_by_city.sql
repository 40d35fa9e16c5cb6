, spelled AS (
    SELECT geography_id,
           trim(regexp_replace(nfc_normalize(lower(city)), '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS city,
           trim(regexp_replace(nfc_normalize(lower(state)), '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS state
    FROM dim_geography
)
SELECT s.city, s.state, count(DISTINCT s.geography_id) AS spellings, count(*) AS items, sum(f.price) AS revenue
FROM fact_order_items f JOIN dim_customers c USING (customer_id) JOIN spelled s USING (geography_id)
GROUP BY ALL
