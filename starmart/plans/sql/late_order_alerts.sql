-- Orders loaded more than 30 days after the start of their creation date.
SELECT order_id, order_created_date, load_dttm,
       CAST(CAST(load_dttm AS DATE) - order_created_date AS INTEGER) AS lag_days
FROM f_order
WHERE load_dttm > CAST(order_created_date AS TIMESTAMP) + INTERVAL 30 DAY
