-- Orders whose fact or a joined dimension row was loaded after 2023-09-01.
SELECT f.order_id, f.craftsman_id, f.customer_id,
       strftime(f.order_created_date, '%Y-%m') AS report_period,
       f.load_dttm > TIMESTAMP '2023-09-01 00:00:00' AS order_changed,
       s.load_dttm > TIMESTAMP '2023-09-01 00:00:00' AS craftsman_changed,
       c.load_dttm > TIMESTAMP '2023-09-01 00:00:00' AS customer_changed,
       p.load_dttm > TIMESTAMP '2023-09-01 00:00:00' AS product_changed
FROM f_order f
JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
WHERE greatest(f.load_dttm, s.load_dttm, c.load_dttm, p.load_dttm) > TIMESTAMP '2023-09-01 00:00:00'
