-- Natural keys held by more than one star row, with the ids holding them.
SELECT 'd_craftsman' AS table_name, list_sort(list(craftsman_id)) AS row_ids, CAST(count(*) AS BIGINT) AS rows
FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING count(*) > 1
UNION ALL
SELECT 'd_customer', list_sort(list(customer_id)), CAST(count(*) AS BIGINT)
FROM d_customer GROUP BY customer_name, customer_email HAVING count(*) > 1
UNION ALL
SELECT 'd_product', list_sort(list(product_id)), CAST(count(*) AS BIGINT)
FROM d_product GROUP BY product_name, product_description, product_price HAVING count(*) > 1
UNION ALL
SELECT 'f_order', list_sort(list(order_id)), CAST(count(*) AS BIGINT)
FROM f_order GROUP BY product_id, craftsman_id, customer_id, order_created_date HAVING count(*) > 1
