-- Required star columns holding nulls: every column but the order completion date.
SELECT * FROM (
SELECT 'd_craftsman' AS table_name, 'craftsman_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_craftsman WHERE craftsman_id IS NULL
UNION ALL
SELECT 'd_craftsman' AS table_name, 'craftsman_name' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_craftsman WHERE craftsman_name IS NULL
UNION ALL
SELECT 'd_craftsman' AS table_name, 'craftsman_address' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_craftsman WHERE craftsman_address IS NULL
UNION ALL
SELECT 'd_craftsman' AS table_name, 'craftsman_birthday' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_craftsman WHERE craftsman_birthday IS NULL
UNION ALL
SELECT 'd_craftsman' AS table_name, 'craftsman_email' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_craftsman WHERE craftsman_email IS NULL
UNION ALL
SELECT 'd_craftsman' AS table_name, 'load_dttm' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_craftsman WHERE load_dttm IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_customer WHERE customer_id IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, 'customer_name' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_customer WHERE customer_name IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, 'customer_address' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_customer WHERE customer_address IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, 'customer_birthday' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_customer WHERE customer_birthday IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, 'customer_email' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_customer WHERE customer_email IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, 'load_dttm' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_customer WHERE load_dttm IS NULL
UNION ALL
SELECT 'd_product' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_product WHERE product_id IS NULL
UNION ALL
SELECT 'd_product' AS table_name, 'product_name' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_product WHERE product_name IS NULL
UNION ALL
SELECT 'd_product' AS table_name, 'product_description' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_product WHERE product_description IS NULL
UNION ALL
SELECT 'd_product' AS table_name, 'product_type' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_product WHERE product_type IS NULL
UNION ALL
SELECT 'd_product' AS table_name, 'product_price' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_product WHERE product_price IS NULL
UNION ALL
SELECT 'd_product' AS table_name, 'load_dttm' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM d_product WHERE load_dttm IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE order_id IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE product_id IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'craftsman_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE craftsman_id IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE customer_id IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'order_created_date' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE order_created_date IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE order_status IS NULL
UNION ALL
SELECT 'f_order' AS table_name, 'load_dttm' AS column_name, CAST(count(*) AS BIGINT) AS null_rows FROM f_order WHERE load_dttm IS NULL
) WHERE null_rows > 0
