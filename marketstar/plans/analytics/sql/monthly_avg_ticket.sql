-- monthly_avg_ticket: appended to the star-schema load's WITH list.
, monthly AS (
    SELECT d.year, d.month, sum(f.price) AS s, count(*) AS n FROM fact_order_items f JOIN dim_dates d ON f.order_date = d.date_id GROUP BY d.year, d.month
)
SELECT year, month, CAST(CAST((2 * CAST(s * 10000 AS HUGEINT) + 100 * n) // (200 * n) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_ticket FROM monthly
