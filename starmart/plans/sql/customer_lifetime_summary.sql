-- Lifetime view of each buyer with at least one order.
SELECT f.customer_id,
       min(strftime(f.order_created_date, '%Y-%m')) AS first_period,
       max(strftime(f.order_created_date, '%Y-%m')) AS last_period,
       CAST(count(DISTINCT strftime(f.order_created_date, '%Y-%m')) AS BIGINT) AS active_months,
       CAST(count(*) AS BIGINT) AS count_order,
       CAST(sum(p.product_price) AS DECIMAL(30,0)) AS total_spending,
       CAST(count(DISTINCT f.craftsman_id) AS BIGINT) AS distinct_craftsmen,
       count_if(f.order_status = 'done') / count(*) AS done_share
FROM f_order f
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
GROUP BY f.customer_id
