-- Surrogate ids held by two or more rows, and null ids.
SELECT 'd_craftsman' AS table_name, craftsman_id AS id, CAST(count(*) AS BIGINT) AS rows FROM d_craftsman GROUP BY craftsman_id HAVING count(*) > 1 OR craftsman_id IS NULL
UNION ALL
SELECT 'd_customer', customer_id, CAST(count(*) AS BIGINT) FROM d_customer GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'd_product', product_id, CAST(count(*) AS BIGINT) FROM d_product GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'f_order', order_id, CAST(count(*) AS BIGINT) FROM f_order GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
