-- Per month: fee on the gross against the sum of per-seller rounded fees.
WITH seller_month AS (
    SELECT f.craftsman_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
           sum(p.product_price) AS total
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_craftsman s ON s.craftsman_id = f.craftsman_id
    GROUP BY 1, 2
)
SELECT report_period,
       CAST(sum(total) AS DECIMAL(30,0)) AS gross,
       CAST((sum(total) + 5) // 10 AS BIGINT) AS fee_of_gross,
       CAST(sum((total + 5) // 10) AS BIGINT) AS fee_sum_of_sellers,
       CAST(sum(CAST(total - total * 0.1 AS DECIMAL(15,2))) AS DECIMAL(25,2)) AS net_sum_of_sellers,
       CAST(sum((total + 5) // 10) - (sum(total) + 5) // 10 AS BIGINT) AS rounding_gap
FROM seller_month
GROUP BY report_period
