-- The ten products whose sets of buyers are most like those of each product.
WITH named AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY product_name, product_description) AS product FROM d_product
), bought AS (
    SELECT DISTINCT product, customer_id FROM f_order JOIN named USING (product_id)
), sizes AS (
    SELECT product, count(*) AS n FROM bought GROUP BY 1
), pairs AS (
    SELECT a.product AS x, b.product AS y, count(*) AS common
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product
    GROUP BY ALL HAVING count(*) >= 3
), scored AS (
    SELECT x, y, common, common / (s.n + t.n - common) AS similarity
    FROM pairs JOIN sizes s ON s.product = x JOIN sizes t ON t.product = y
)
SELECT x AS product_id,
       CAST(row_number() OVER (PARTITION BY x ORDER BY similarity DESC, common DESC, y) AS INTEGER) AS rank,
       y AS also_bought_id, common AS common_buyers, similarity
FROM scored
QUALIFY rank <= 10
