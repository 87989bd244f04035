-- Stored products priced at zero or below.
SELECT product_id, product_price FROM d_product WHERE product_price <= 0
