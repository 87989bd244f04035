-- Next watermark for previous watermarks 2023-09-01 and 2030-01-01, run time 2024-01-01 03:30.
WITH detail AS (
    SELECT greatest(f.load_dttm, s.load_dttm, c.load_dttm, p.load_dttm) AS newest
    FROM f_order f
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
), marks AS (
    SELECT * FROM (VALUES (TIMESTAMP '2023-09-01 00:00:00'), (TIMESTAMP '2030-01-01 00:00:00')) t(watermark_in)
)
SELECT m.watermark_in,
       coalesce(max(d.newest), TIMESTAMP '2024-01-01 03:30:00') AS watermark_out,
       CAST(count(d.newest) AS BIGINT) AS changed_orders
FROM marks m
LEFT JOIN detail d ON d.newest > m.watermark_in
GROUP BY m.watermark_in
