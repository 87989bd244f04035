-- Dimension rows that no order fact refers to.
SELECT 'd_craftsman' AS table_name, craftsman_id AS id, load_dttm FROM d_craftsman d
WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.craftsman_id = d.craftsman_id)
UNION ALL
SELECT 'd_customer', customer_id, load_dttm FROM d_customer d
WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.customer_id = d.customer_id)
UNION ALL
SELECT 'd_product', product_id, load_dttm FROM d_product d
WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.product_id = d.product_id)
