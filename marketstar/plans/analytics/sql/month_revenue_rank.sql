-- month_revenue_rank: appended to the star-schema load's WITH list.
, monthly AS (
    SELECT d.year, d.month, sum(f.price) AS s, count(*) AS n FROM fact_order_items f JOIN dim_dates d ON f.order_date = d.date_id GROUP BY d.year, d.month
)
SELECT year, month, CAST(round(s, 2) AS DECIMAL(38,2)) AS revenue,
       rank() OVER (ORDER BY s DESC) AS revenue_rank
FROM monthly
