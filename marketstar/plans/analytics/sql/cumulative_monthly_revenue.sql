-- cumulative_monthly_revenue: appended to the star-schema load's WITH list.
, monthly AS (
    SELECT d.year, d.month, sum(f.price) AS s, count(*) AS n FROM fact_order_items f JOIN dim_dates d ON f.order_date = d.date_id GROUP BY d.year, d.month
)
SELECT year, month, CAST(s AS DECIMAL(38,4)) AS revenue,
       CAST(sum(s) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4))
           AS cumulative_revenue
FROM monthly
