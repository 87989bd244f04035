-- Rows staged by the ingest stream once every row has arrived: each distinct conformed row once.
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
