-- Seller by month report over the star, ages on 2024-01-01.
WITH detail AS (
    SELECT f.craftsman_id,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           f.order_id,
           p.product_price,
           p.product_type,
           f.order_status,
           f.order_completion_date - f.order_created_date AS days,
           date_part('year', age(TIMESTAMP '2024-01-01', CAST(c.customer_birthday AS TIMESTAMP))) AS customer_age
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
), agg AS (
    SELECT craftsman_id, report_period,
           sum(product_price) AS total,
           count(order_id) AS n,
           sum(customer_age) AS age_sum,
           quantile_cont(days, 0.5) AS med,
           mode(product_type ORDER BY product_type) AS top_cat,
           count_if(order_status = 'created') AS c1,
           count_if(order_status = 'in progress') AS c2,
           count_if(order_status = 'delivery') AS c3,
           count_if(order_status = 'done') AS c4,
           count_if(order_status IS DISTINCT FROM 'done') AS c5
    FROM detail
    GROUP BY craftsman_id, report_period
)
SELECT d.craftsman_id, d.craftsman_name, d.craftsman_address, d.craftsman_birthday, d.craftsman_email,
       CAST(a.total - a.total * 0.1 AS DECIMAL(15,2)) AS craftsman_money,
       CAST((a.total + 5) // 10 AS BIGINT) AS platform_money,
       CAST(a.n AS BIGINT) AS count_order,
       CAST(CAST((200 * a.total + a.n) // (2 * a.n) AS BIGINT) * 0.01 AS DECIMAL(10,2)) AS avg_price_order,
       CAST(CAST((20 * a.age_sum + a.n) // (2 * a.n) AS BIGINT) * 0.1 AS DECIMAL(3,1)) AS avg_age_customer,
       CAST(a.med AS DECIMAL(10,1)) AS median_time_order_completed,
       a.top_cat AS top_product_category,
       CAST(a.c1 AS BIGINT) AS count_order_created,
       CAST(a.c2 AS BIGINT) AS count_order_in_progress,
       CAST(a.c3 AS BIGINT) AS count_order_delivery,
       CAST(a.c4 AS BIGINT) AS count_order_done,
       CAST(a.c5 AS BIGINT) AS count_order_not_done,
       a.report_period
FROM agg a
JOIN d_craftsman d ON d.craftsman_id = a.craftsman_id
