-- Products stored under several prices, with their ids and orders.
WITH groups AS (
    SELECT product_name, product_description,
           list_sort(list(DISTINCT product_price)) AS prices,
           list_sort(list(product_id)) AS product_ids
    FROM d_product
    GROUP BY product_name, product_description
    HAVING count(DISTINCT product_price) >= 2
)
SELECT g.product_name, g.product_description, g.prices, g.product_ids,
       CAST((SELECT count(*) FROM f_order f WHERE list_contains(g.product_ids, f.product_id)) AS BIGINT) AS orders
FROM groups g
