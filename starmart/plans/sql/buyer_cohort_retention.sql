-- Buyers by the month of their first order, followed through later months.
WITH detail AS (
    SELECT o.customer_id, date_trunc('month', o.order_created_date) AS month, p.product_price
    FROM f_order o JOIN d_product p USING (product_id)
), first AS (
    SELECT customer_id, min(month) AS cohort FROM detail GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1
), months AS (
    SELECT cohort, month, count(DISTINCT customer_id) AS buyers, sum(product_price) AS revenue
    FROM detail JOIN first USING (customer_id) GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, buyers, buyers / cohort_size AS retention,
       CAST(revenue AS DECIMAL(30, 0)) AS revenue,
       CAST((SELECT sum(e.revenue) FROM months e WHERE e.cohort = m.cohort AND e.month <= m.month) AS DECIMAL(30, 0)) AS cumulative_revenue
FROM months m JOIN sizes USING (cohort)
