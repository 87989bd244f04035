-- Each seller's monthly revenue against the previous calendar month.
WITH monthly AS (
    SELECT f.craftsman_id, date_trunc('month', f.order_created_date) AS month,
           CAST(sum(p.product_price) AS BIGINT) AS total
    FROM f_order f JOIN d_product p ON p.product_id = f.product_id
    GROUP BY 1, 2
)
SELECT m.craftsman_id, strftime(m.month, '%Y-%m') AS report_period, m.total,
       prev.total AS prev_total,
       (m.total - prev.total) / prev.total AS change_ratio
FROM monthly m
LEFT JOIN monthly prev
  ON prev.craftsman_id = m.craftsman_id AND prev.month = m.month - INTERVAL 1 MONTH
