-- first_purchase_cohorts: appended to the star-schema load's WITH list.
, per_person AS (
    SELECT c.customer_unique_id, min(f.order_date) AS first_date,
           max(year(f.order_date) * 100 + month(f.order_date)) AS last_month
    FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id
    GROUP BY c.customer_unique_id
)
SELECT CAST(year(first_date) AS INTEGER) AS year, CAST(month(first_date) AS INTEGER) AS month,
       count(*) AS persons,
       count(*) FILTER (WHERE last_month > year(first_date) * 100 + month(first_date)) AS returning
FROM per_person GROUP BY 1, 2
