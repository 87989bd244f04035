-- Months before 2023-09 that the changes after 2023-09-01 restate.
WITH delta AS (
    SELECT f.craftsman_id, strftime(f.order_created_date, '%Y-%m') AS report_period, f.load_dttm AS fact_stamp
    FROM f_order f
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    WHERE greatest(f.load_dttm, s.load_dttm, c.load_dttm, p.load_dttm) > TIMESTAMP '2023-09-01 00:00:00'
)
SELECT report_period,
       CAST(count(*) AS BIGINT) AS delta_orders,
       CAST(count(DISTINCT craftsman_id) AS BIGINT) AS craftsmen,
       CAST(count_if(fact_stamp > TIMESTAMP '2023-09-01 00:00:00') AS BIGINT) AS new_orders
FROM delta
WHERE report_period < '2023-09'
GROUP BY report_period
