-- Raw source profile: nulls per column, repeated rows, bad statuses, prices and dates, per table.
SELECT * FROM (
SELECT 'craft_market_wide' AS source_table, 'null:order_id' AS "check", CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:order_created_date' AS "check", CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:order_status' AS "check", CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:craftsman_id' AS "check", CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:craftsman_name' AS "check", CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:craftsman_address' AS "check", CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:craftsman_birthday' AS "check", CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:craftsman_email' AS "check", CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:product_id' AS "check", CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:product_name' AS "check", CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:product_description' AS "check", CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:product_type' AS "check", CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:product_price' AS "check", CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:customer_id' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:customer_name' AS "check", CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:customer_address' AS "check", CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:customer_birthday' AS "check", CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide' AS source_table, 'null:customer_email' AS "check", CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS rows FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'status', CAST(count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')) AS BIGINT) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'price', CAST(count(*) FILTER (WHERE product_price <= 0) AS BIGINT) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'dates', CAST(count(*) FILTER (WHERE order_completion_date < order_created_date) AS BIGINT) FROM craft_market_wide
UNION ALL
SELECT 'craft_market_wide', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_market_wide GROUP BY order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email)
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:craftsman_id' AS "check", CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:craftsman_name' AS "check", CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:craftsman_address' AS "check", CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:craftsman_birthday' AS "check", CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:craftsman_email' AS "check", CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:product_id' AS "check", CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:product_name' AS "check", CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:product_description' AS "check", CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:product_type' AS "check", CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products' AS source_table, 'null:product_price' AS "check", CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS rows FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products', 'price', CAST(count(*) FILTER (WHERE product_price <= 0) AS BIGINT) FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_masters_products', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_market_masters_products GROUP BY craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price)
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:order_id' AS "check", CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:order_created_date' AS "check", CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:order_status' AS "check", CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:product_id' AS "check", CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:craftsman_id' AS "check", CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:customer_id' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:customer_name' AS "check", CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:customer_address' AS "check", CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:customer_birthday' AS "check", CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers' AS source_table, 'null:customer_email' AS "check", CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS rows FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'status', CAST(count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')) AS BIGINT) FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'dates', CAST(count(*) FILTER (WHERE order_completion_date < order_created_date) AS BIGINT) FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders_customers', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_market_orders_customers GROUP BY order_id, order_created_date, order_completion_date, order_status, product_id, craftsman_id, customer_id, customer_name, customer_address, customer_birthday, customer_email)
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:order_id' AS "check", CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:order_created_date' AS "check", CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:order_status' AS "check", CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:product_id' AS "check", CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:product_name' AS "check", CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:product_description' AS "check", CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:product_type' AS "check", CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:product_price' AS "check", CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:craftsman_id' AS "check", CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders' AS source_table, 'null:customer_id' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'status', CAST(count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')) AS BIGINT) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'price', CAST(count(*) FILTER (WHERE product_price <= 0) AS BIGINT) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'dates', CAST(count(*) FILTER (WHERE order_completion_date < order_created_date) AS BIGINT) FROM craft_market_orders
UNION ALL
SELECT 'craft_market_orders', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_market_orders GROUP BY order_id, order_created_date, order_completion_date, order_status, product_id, product_name, product_description, product_type, product_price, craftsman_id, customer_id)
UNION ALL
SELECT 'craft_market_craftsmans' AS source_table, 'null:craftsman_id' AS "check", CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS rows FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_craftsmans' AS source_table, 'null:craftsman_name' AS "check", CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS rows FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_craftsmans' AS source_table, 'null:craftsman_address' AS "check", CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS rows FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_craftsmans' AS source_table, 'null:craftsman_birthday' AS "check", CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS rows FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_craftsmans' AS source_table, 'null:craftsman_email' AS "check", CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS rows FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_craftsmans', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_market_craftsmans GROUP BY craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email)
UNION ALL
SELECT 'craft_market_customers' AS source_table, 'null:customer_id' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM craft_market_customers
UNION ALL
SELECT 'craft_market_customers' AS source_table, 'null:customer_name' AS "check", CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS rows FROM craft_market_customers
UNION ALL
SELECT 'craft_market_customers' AS source_table, 'null:customer_address' AS "check", CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS rows FROM craft_market_customers
UNION ALL
SELECT 'craft_market_customers' AS source_table, 'null:customer_birthday' AS "check", CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS rows FROM craft_market_customers
UNION ALL
SELECT 'craft_market_customers' AS source_table, 'null:customer_email' AS "check", CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS rows FROM craft_market_customers
UNION ALL
SELECT 'craft_market_customers', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_market_customers GROUP BY customer_id, customer_name, customer_address, customer_birthday, customer_email)
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:order_id' AS "check", CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:order_created_date' AS "check", CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:order_status' AS "check", CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:craftsman_id' AS "check", CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:craftsman_name' AS "check", CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:craftsman_address' AS "check", CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:craftsman_birthday' AS "check", CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:craftsman_email' AS "check", CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:product_id' AS "check", CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:product_name' AS "check", CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:product_description' AS "check", CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:product_type' AS "check", CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:product_price' AS "check", CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS source_table, 'null:customer_id' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'status', CAST(count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')) AS BIGINT) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'price', CAST(count(*) FILTER (WHERE product_price <= 0) AS BIGINT) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'dates', CAST(count(*) FILTER (WHERE order_completion_date < order_created_date) AS BIGINT) FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM craft_products_orders GROUP BY order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id)
UNION ALL
SELECT 'external_customers' AS source_table, 'null:customer_id' AS "check", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM external_customers
UNION ALL
SELECT 'external_customers' AS source_table, 'null:customer_name' AS "check", CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS rows FROM external_customers
UNION ALL
SELECT 'external_customers' AS source_table, 'null:customer_address' AS "check", CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS rows FROM external_customers
UNION ALL
SELECT 'external_customers' AS source_table, 'null:customer_birthday' AS "check", CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS rows FROM external_customers
UNION ALL
SELECT 'external_customers' AS source_table, 'null:customer_email' AS "check", CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS rows FROM external_customers
UNION ALL
SELECT 'external_customers', 'repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM external_customers GROUP BY customer_id, customer_name, customer_address, customer_birthday, customer_email)
) WHERE rows > 0
