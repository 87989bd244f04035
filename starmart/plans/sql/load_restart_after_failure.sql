-- The order fact after an interrupted load is run again: equal to one uninterrupted load.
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
), batch_facts AS (
    SELECT DISTINCT craftsman_name, craftsman_email, customer_name, customer_email,
           product_name, product_description, product_price,
           order_created_date, order_completion_date, order_status
    FROM accepted
), seller_rows AS (
    -- Every stored row holding a natural key, or one new row (no id yet) for a new key.
    SELECT craftsman_name, craftsman_email, craftsman_id AS sid FROM d_craftsman
    UNION ALL
    SELECT DISTINCT a.craftsman_name, a.craftsman_email, CAST(NULL AS BIGINT) FROM accepted a
    WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d
                      WHERE d.craftsman_name = a.craftsman_name AND d.craftsman_email = a.craftsman_email)
), buyer_rows AS (
    SELECT customer_name, customer_email, customer_id AS uid FROM d_customer
    UNION ALL
    SELECT DISTINCT a.customer_name, a.customer_email, CAST(NULL AS BIGINT) FROM accepted a
    WHERE NOT EXISTS (SELECT 1 FROM d_customer d
                      WHERE d.customer_name = a.customer_name AND d.customer_email = a.customer_email)
), product_rows AS (
    SELECT product_name, product_description, product_price, product_id AS pid FROM d_product
    UNION ALL
    SELECT DISTINCT a.product_name, a.product_description, a.product_price, CAST(NULL AS BIGINT) FROM accepted a
    WHERE NOT EXISTS (SELECT 1 FROM d_product d
                      WHERE d.product_name = a.product_name AND d.product_description = a.product_description
                        AND d.product_price = a.product_price)
), resolved AS (
    SELECT b.*, s.sid, u.uid, p.pid
    FROM batch_facts b
    JOIN seller_rows s ON s.craftsman_name = b.craftsman_name AND s.craftsman_email = b.craftsman_email
    JOIN buyer_rows u ON u.customer_name = b.customer_name AND u.customer_email = b.customer_email
    JOIN product_rows p ON p.product_name = b.product_name AND p.product_description = b.product_description
                       AND p.product_price = b.product_price
), stored AS (
    SELECT s.craftsman_name, s.craftsman_email, c.customer_name, c.customer_email,
           p.product_name, p.product_description, p.product_price,
           f.order_created_date, f.order_completion_date, f.order_status, f.load_dttm,
           f.craftsman_id, f.customer_id, f.product_id
    FROM f_order f
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
)
SELECT st.craftsman_name, st.craftsman_email, st.customer_name, st.customer_email,
       st.product_name, st.product_description, st.product_price, st.order_created_date,
       r.order_completion_date, r.order_status,
       TIMESTAMP '2024-01-01 03:00:00' AS load_dttm, false AS is_new
FROM stored st
JOIN resolved r ON r.sid = st.craftsman_id AND r.uid = st.customer_id AND r.pid = st.product_id
               AND r.order_created_date = st.order_created_date
UNION ALL
SELECT st.craftsman_name, st.craftsman_email, st.customer_name, st.customer_email,
       st.product_name, st.product_description, st.product_price, st.order_created_date,
       st.order_completion_date, st.order_status, st.load_dttm, false
FROM stored st
WHERE NOT EXISTS (SELECT 1 FROM resolved r
                  WHERE r.sid = st.craftsman_id AND r.uid = st.customer_id AND r.pid = st.product_id
                    AND r.order_created_date = st.order_created_date)
UNION ALL
SELECT r.craftsman_name, r.craftsman_email, r.customer_name, r.customer_email,
       r.product_name, r.product_description, r.product_price, r.order_created_date,
       r.order_completion_date, r.order_status, TIMESTAMP '2024-01-01 03:00:00', true
FROM resolved r
WHERE r.sid IS NULL OR r.uid IS NULL OR r.pid IS NULL
   OR NOT EXISTS (SELECT 1 FROM f_order f
                  WHERE f.craftsman_id = r.sid AND f.customer_id = r.uid AND f.product_id = r.pid
                    AND f.order_created_date = r.order_created_date)
