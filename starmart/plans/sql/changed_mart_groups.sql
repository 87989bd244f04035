-- Changed seller-month groups after 2023-09-01, split into existing and new.
WITH detail AS (
    SELECT f.craftsman_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
           greatest(f.load_dttm, s.load_dttm, c.load_dttm, p.load_dttm) AS newest,
           (f.load_dttm <= TIMESTAMP '2023-09-01 00:00:00' AND s.load_dttm <= TIMESTAMP '2023-09-01 00:00:00'
            AND c.load_dttm <= TIMESTAMP '2023-09-01 00:00:00' AND p.load_dttm <= TIMESTAMP '2023-09-01 00:00:00') AS before
    FROM f_order f
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT craftsman_id, report_period,
       CASE WHEN bool_or(before) THEN 'existing' ELSE 'new' END AS kind,
       CAST(count_if(newest > TIMESTAMP '2023-09-01 00:00:00') AS BIGINT) AS delta_orders
FROM detail
GROUP BY craftsman_id, report_period
HAVING count_if(newest > TIMESTAMP '2023-09-01 00:00:00') > 0
