-- Stored orders with a status outside the four allowed values.
SELECT order_id, order_status FROM f_order
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')
