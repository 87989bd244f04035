-- Stored seller, buyer and product attributes that the accepted batch overwrites.
WITH batch AS (
    SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email
    FROM craft_market_wide
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
           m.product_id, m.product_name, m.product_description, m.product_type, m.product_price,
           o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM craft_market_orders_customers o
    JOIN craft_market_masters_products m
      ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           s.craftsman_id, s.craftsman_name, s.craftsman_address, s.craftsman_birthday, s.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_market_orders o
    JOIN craft_market_craftsmans s ON o.craftsman_id = s.craftsman_id
    JOIN craft_market_customers c ON o.customer_id = c.customer_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_products_orders o
    JOIN external_customers c ON o.customer_id = c.customer_id
), flagged AS (
    SELECT b.*,
           list_filter([
               CASE WHEN order_id IS NULL THEN 'null:order_id' END,
               CASE WHEN order_created_date IS NULL THEN 'null:order_created_date' END,
               CASE WHEN order_status IS NULL THEN 'null:order_status' END,
               CASE WHEN craftsman_id IS NULL THEN 'null:craftsman_id' END,
               CASE WHEN craftsman_name IS NULL THEN 'null:craftsman_name' END,
               CASE WHEN craftsman_address IS NULL THEN 'null:craftsman_address' END,
               CASE WHEN craftsman_birthday IS NULL THEN 'null:craftsman_birthday' END,
               CASE WHEN craftsman_email IS NULL THEN 'null:craftsman_email' END,
               CASE WHEN product_id IS NULL THEN 'null:product_id' END,
               CASE WHEN product_name IS NULL THEN 'null:product_name' END,
               CASE WHEN product_description IS NULL THEN 'null:product_description' END,
               CASE WHEN product_type IS NULL THEN 'null:product_type' END,
               CASE WHEN product_price IS NULL THEN 'null:product_price' END,
               CASE WHEN customer_id IS NULL THEN 'null:customer_id' END,
               CASE WHEN customer_name IS NULL THEN 'null:customer_name' END,
               CASE WHEN customer_address IS NULL THEN 'null:customer_address' END,
               CASE WHEN customer_birthday IS NULL THEN 'null:customer_birthday' END,
               CASE WHEN customer_email IS NULL THEN 'null:customer_email' END,
               CASE WHEN order_status NOT IN ('created', 'in progress', 'delivery', 'done') THEN 'status' END,
               CASE WHEN product_price <= 0 THEN 'price' END,
               CASE WHEN order_completion_date < order_created_date THEN 'dates' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM batch b
), clean AS (
    SELECT * FROM flagged WHERE len(reasons) = 0
), seller_conflict AS (
    SELECT craftsman_name, craftsman_email FROM clean
    GROUP BY craftsman_name, craftsman_email
    HAVING count(DISTINCT (craftsman_address, craftsman_birthday)) >= 2
), buyer_conflict AS (
    SELECT customer_name, customer_email FROM clean
    GROUP BY customer_name, customer_email
    HAVING count(DISTINCT (customer_address, customer_birthday)) >= 2
), product_conflict AS (
    SELECT product_name, product_description, product_price FROM clean
    GROUP BY product_name, product_description, product_price
    HAVING count(DISTINCT product_type) >= 2
), order_conflict AS (
    SELECT craftsman_name, craftsman_email, customer_name, customer_email,
           product_name, product_description, product_price, order_created_date
    FROM clean
    GROUP BY ALL
    HAVING count(DISTINCT (coalesce(CAST(order_completion_date AS VARCHAR), '~'), order_status)) >= 2
), accepted AS (
    SELECT c.* FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM seller_conflict s
                      WHERE s.craftsman_name = c.craftsman_name AND s.craftsman_email = c.craftsman_email)
      AND NOT EXISTS (SELECT 1 FROM buyer_conflict s
                      WHERE s.customer_name = c.customer_name AND s.customer_email = c.customer_email)
      AND NOT EXISTS (SELECT 1 FROM product_conflict s
                      WHERE s.product_name = c.product_name AND s.product_description = c.product_description
                        AND s.product_price = c.product_price)
      AND NOT EXISTS (SELECT 1 FROM order_conflict s
                      WHERE s.craftsman_name = c.craftsman_name AND s.craftsman_email = c.craftsman_email
                        AND s.customer_name = c.customer_name AND s.customer_email = c.customer_email
                        AND s.product_name = c.product_name AND s.product_description = c.product_description
                        AND s.product_price = c.product_price AND s.order_created_date = c.order_created_date)
), sellers AS (
    SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM accepted
), buyers AS (
    SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM accepted
), products AS (
    SELECT DISTINCT product_name, product_description, product_price, product_type FROM accepted
)
SELECT 'd_craftsman' AS dimension, d.craftsman_id AS row_id, 'craftsman_address' AS column_name,
       d.craftsman_address AS old_value, b.craftsman_address AS new_value
FROM d_craftsman d JOIN sellers b ON b.craftsman_name = d.craftsman_name AND b.craftsman_email = d.craftsman_email
WHERE d.craftsman_address IS DISTINCT FROM b.craftsman_address
UNION ALL
SELECT 'd_craftsman', d.craftsman_id, 'craftsman_birthday', strftime(d.craftsman_birthday, '%Y-%m-%d'), strftime(b.craftsman_birthday, '%Y-%m-%d')
FROM d_craftsman d JOIN sellers b ON b.craftsman_name = d.craftsman_name AND b.craftsman_email = d.craftsman_email
WHERE d.craftsman_birthday IS DISTINCT FROM b.craftsman_birthday
UNION ALL
SELECT 'd_customer', d.customer_id, 'customer_address', d.customer_address, b.customer_address
FROM d_customer d JOIN buyers b ON b.customer_name = d.customer_name AND b.customer_email = d.customer_email
WHERE d.customer_address IS DISTINCT FROM b.customer_address
UNION ALL
SELECT 'd_customer', d.customer_id, 'customer_birthday', strftime(d.customer_birthday, '%Y-%m-%d'), strftime(b.customer_birthday, '%Y-%m-%d')
FROM d_customer d JOIN buyers b ON b.customer_name = d.customer_name AND b.customer_email = d.customer_email
WHERE d.customer_birthday IS DISTINCT FROM b.customer_birthday
UNION ALL
SELECT 'd_product', d.product_id, 'product_type', d.product_type, b.product_type
FROM d_product d JOIN products b ON b.product_name = d.product_name AND b.product_description = d.product_description
                                AND b.product_price = d.product_price
WHERE d.product_type IS DISTINCT FROM b.product_type
