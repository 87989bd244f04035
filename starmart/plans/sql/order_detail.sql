-- One enriched row per order with all three dimension rows; ages on 2024-01-01.
SELECT f.order_id, f.craftsman_id, f.customer_id, f.product_id,
       p.product_price, p.product_type, f.order_status,
       strftime(f.order_created_date, '%Y-%m') AS report_period,
       CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
       CAST(date_part('year', age(TIMESTAMP '2024-01-01', CAST(s.craftsman_birthday AS TIMESTAMP))) AS INTEGER) AS craftsman_age,
       CAST(date_part('year', age(TIMESTAMP '2024-01-01', CAST(c.customer_birthday AS TIMESTAMP))) AS INTEGER) AS customer_age,
       greatest(f.load_dttm, p.load_dttm, c.load_dttm, s.load_dttm) AS max_load_dttm
FROM f_order f
JOIN d_product p ON p.product_id = f.product_id
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
