-- months_above_mean_month: months whose revenue exceeds the mean monthly revenue.
, monthly AS (
    SELECT d.year, d.month, sum(f.price) AS s
    FROM fact_order_items f JOIN dim_dates d ON f.order_date = d.date_id
    GROUP BY d.year, d.month
)
SELECT year, month, CAST(round(s, 2) AS DECIMAL(38,2)) AS revenue
FROM monthly CROSS JOIN (SELECT sum(s) AS total, count(*) AS months FROM monthly) t
WHERE monthly.s * t.months > t.total
