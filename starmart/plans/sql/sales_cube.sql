-- Sales by month, product category and order status, with a row for every subtotal.
SELECT strftime(o.order_created_date, '%Y-%m') AS report_period, p.product_type, o.order_status,
       count(*) AS orders,
       CAST(sum(p.product_price) AS DECIMAL(30, 0)) AS revenue,
       count(DISTINCT o.customer_id) AS buyers,
       count(DISTINCT o.craftsman_id) AS sellers,
       median(CAST(o.order_completion_date AS DATE) - CAST(o.order_created_date AS DATE)) AS median_days
FROM f_order o JOIN d_product p USING (product_id)
GROUP BY CUBE (strftime(o.order_created_date, '%Y-%m'), p.product_type, o.order_status)
