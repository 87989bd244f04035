-- Natural keys the batch sends with two or more attribute sets, and whether the warehouse holds them.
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
)
SELECT 'craftsman' AS entity, craftsman_name AS key_name, craftsman_email AS key_detail, CAST(NULL AS BIGINT) AS key_price,
       CAST(count(DISTINCT (craftsman_address, craftsman_birthday)) AS BIGINT) AS versions,
       EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = b.craftsman_name AND d.craftsman_email = b.craftsman_email) AS in_warehouse
FROM batch b
WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND craftsman_address IS NOT NULL AND craftsman_birthday IS NOT NULL
GROUP BY craftsman_name, craftsman_email
HAVING count(DISTINCT (craftsman_address, craftsman_birthday)) >= 2
UNION ALL
SELECT 'customer', customer_name, customer_email, CAST(NULL AS BIGINT),
       CAST(count(DISTINCT (customer_address, customer_birthday)) AS BIGINT),
       EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = b.customer_name AND d.customer_email = b.customer_email)
FROM batch b
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND customer_address IS NOT NULL AND customer_birthday IS NOT NULL
GROUP BY customer_name, customer_email
HAVING count(DISTINCT (customer_address, customer_birthday)) >= 2
UNION ALL
SELECT 'product', product_name, product_description, product_price,
       CAST(count(DISTINCT product_type) AS BIGINT),
       EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = b.product_name AND d.product_description = b.product_description AND d.product_price = b.product_price)
FROM batch b
WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL AND product_type IS NOT NULL
GROUP BY product_name, product_description, product_price
HAVING count(DISTINCT product_type) >= 2
