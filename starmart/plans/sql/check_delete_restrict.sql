-- Dimension rows loaded before 2022-01-01 that order facts still use.
SELECT 'd_craftsman' AS table_name, d.craftsman_id AS id, CAST(count(*) AS BIGINT) AS facts
FROM d_craftsman d JOIN f_order f ON f.craftsman_id = d.craftsman_id
WHERE d.load_dttm < TIMESTAMP '2022-01-01 00:00:00' GROUP BY d.craftsman_id
UNION ALL
SELECT 'd_customer', d.customer_id, CAST(count(*) AS BIGINT)
FROM d_customer d JOIN f_order f ON f.customer_id = d.customer_id
WHERE d.load_dttm < TIMESTAMP '2022-01-01 00:00:00' GROUP BY d.customer_id
UNION ALL
SELECT 'd_product', d.product_id, CAST(count(*) AS BIGINT)
FROM d_product d JOIN f_order f ON f.product_id = d.product_id
WHERE d.load_dttm < TIMESTAMP '2022-01-01 00:00:00' GROUP BY d.product_id
