-- Source order rows that the conforming inner joins drop, with the reason.
WITH orphans AS (
    SELECT 'craft_market_orders_customers' AS source_table, o.order_id, 'no_catalogue' AS reason
    FROM craft_market_orders_customers o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m
                      WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
    UNION ALL
    SELECT 'craft_market_orders', o.order_id, 'no_seller'
    FROM craft_market_orders o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans s WHERE s.craftsman_id = o.craftsman_id)
    UNION ALL
    SELECT 'craft_market_orders', o.order_id, 'no_buyer'
    FROM craft_market_orders o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = o.customer_id)
    UNION ALL
    SELECT 'craft_products_orders', o.order_id, 'no_buyer'
    FROM craft_products_orders o
    WHERE NOT EXISTS (SELECT 1 FROM external_customers c WHERE c.customer_id = o.customer_id)
)
SELECT source_table, order_id, reason, CAST(count(*) AS BIGINT) AS rows
FROM orphans
GROUP BY source_table, order_id, reason
