-- System 3 orders joined to its seller and buyer tables.
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       s.craftsman_id, s.craftsman_name, s.craftsman_address, s.craftsman_birthday, s.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
FROM craft_market_orders o
JOIN craft_market_craftsmans s ON o.craftsman_id = s.craftsman_id
JOIN craft_market_customers c ON o.customer_id = c.customer_id
