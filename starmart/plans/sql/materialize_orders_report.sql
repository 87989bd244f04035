-- The stored monthly sales report after it is created and refreshed over the current star.
WITH detail AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period,
           f.order_id, p.product_price, f.order_status,
           f.order_completion_date - f.order_created_date AS days,
           date_part('year', age(TIMESTAMP '2024-01-01', CAST(s.craftsman_birthday AS TIMESTAMP))) AS craftsman_age,
           date_part('year', age(TIMESTAMP '2024-01-01', CAST(c.customer_birthday AS TIMESTAMP))) AS customer_age
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
)
SELECT CAST(sum(product_price) AS DECIMAL(30,0)) AS total_money,
       CAST(count(order_id) AS BIGINT) AS total_products,
       avg(craftsman_age) AS avg_age_craftsman,
       avg(customer_age) AS avg_age_customer,
       CAST(count_if(order_status = 'created') AS BIGINT) AS count_order_created,
       CAST(count_if(order_status = 'in progress') AS BIGINT) AS count_order_in_progress,
       CAST(count_if(order_status = 'delivery') AS BIGINT) AS count_order_delivery,
       CAST(count_if(order_status = 'done') AS BIGINT) AS count_order_done,
       CAST(count_if(order_status IS DISTINCT FROM 'done') AS BIGINT) AS count_order_not_done,
       avg(days) AS avg_days_complete_orders,
       quantile_cont(days, 0.5) AS median_days_complete_orders,
       report_period
FROM detail
GROUP BY report_period
ORDER BY total_money, report_period
