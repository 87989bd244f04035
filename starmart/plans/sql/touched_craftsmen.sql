-- Sellers with a change after 2023-09-01 in a month they already had, with their full history size.
WITH detail AS (
    SELECT f.craftsman_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
           greatest(f.load_dttm, s.load_dttm, c.load_dttm, p.load_dttm) AS newest,
           (f.load_dttm <= TIMESTAMP '2023-09-01 00:00:00' AND s.load_dttm <= TIMESTAMP '2023-09-01 00:00:00'
            AND c.load_dttm <= TIMESTAMP '2023-09-01 00:00:00' AND p.load_dttm <= TIMESTAMP '2023-09-01 00:00:00') AS before
    FROM f_order f
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), groups AS (
    SELECT craftsman_id, report_period FROM detail
    GROUP BY 1, 2
    HAVING bool_or(before) AND count_if(newest > TIMESTAMP '2023-09-01 00:00:00') > 0
)
SELECT craftsman_id,
       CAST(count(DISTINCT report_period) AS BIGINT) AS months,
       CAST(count(*) AS BIGINT) AS orders
FROM detail
WHERE craftsman_id IN (SELECT craftsman_id FROM groups)
GROUP BY craftsman_id
